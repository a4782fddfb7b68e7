"""Merkle manifest of a table: one root digest, and for every row a proof that the table holds it.

Rows are hashed to leaves. Each group's leaves form a tree of their own, whose
root joins those of the other groups in a last tree. Any ``FAN_OUT`` neighbours
become one node of the next level, one grouping per level.

Proofs come from pointer jumping. At first each node knows its parent and the
digests beside it there. Joining nodes to the nodes they point to doubles the
distance and strings their digests together, so every leaf reaches the root
after as many joins as the height has binary digits. After each step only
nodes high enough to be pointed to again are kept, which soon are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.row_numbers import number_rows
from strata.operators.iteration import Rounds

FAN_OUT = 3


def digest(*values: Column | str) -> Column:
    """SHA-256 of the values in lowercase hex, each as its length in bytes, a colon and itself; ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(b""), lambda found, node: F.concat(found, node["digest"]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along its proof, in hex like the leaf."""
    return F.aggregate(proof, leaf, lambda at, step: F.sha2(
        F.concat(_hex(step["before"]), at, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's neighbours upwards."""
    return F.sha2(F.concat(F.lit(""), F.array_join(F.transform(
        proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")), 256)


def _levels(nodes: DataFrame, rounds: Rounds) -> tuple[list[DataFrame], DataFrame]:
    """Grow all trees of ``nodes`` to their roots. Returns each level's runs of siblings, and the roots.

    A node's id is the number of its first leaf times 64 plus its height.
    """
    roots, levels = [nodes.where("size = 1")], []
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        runs = (nodes.where("size > 1").groupBy("tree", F.expr(f"at div {FAN_OUT}").alias("at"), "size")
                .agg(F.sort_array(F.collect_list(F.struct("at", "id", "height", "digest", "subroot", "item")))
                     .alias("nodes")))
        height = F.array_max(F.transform("nodes", lambda node: node["height"])) + 1
        runs = rounds.materialise(runs.withColumn("height", height).select(
            "tree", "at", F.ceil(F.col("size") / FAN_OUT).alias("size"), "height", "nodes",
            (F.shiftleft(F.shiftright(F.col("nodes")[0]["id"], 6), 6) + F.col("height")).alias("id"),
            F.unhex(F.sha2(_hex(_joined(F.col("nodes"))), 256)).alias("digest")))
        levels.append(runs)
        nodes = runs.drop("nodes").withColumns({
            "subroot": F.lit(None).cast("binary"), "item": F.lit(None).cast(nodes.schema["item"].dataType)})
        roots.append(nodes.where("size = 1"))
        widest = -(-widest // FAN_OUT)
    return levels, reduce(DataFrame.unionByName, roots)


def _links(runs: DataFrame) -> DataFrame:
    """Every node of a level with its parent (``up``) and the digests before and after it there."""
    one = runs.select(F.col("id").alias("up"), "nodes", F.posexplode("nodes").alias("k", "node"))
    return one.select("node.id", "up", "node.height", "node.digest", "node.subroot", "node.item", F.array(F.struct(
        _joined(F.expr("slice(nodes, 1, k)")).alias("before"),
        _joined(F.expr(f"slice(nodes, k + 2, {FAN_OUT})")).alias("after"))).alias("proof"))


def prove(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Build the manifest of ``rows`` and return each row with its proof.

    ``rows`` has a column ``leaf``, the row's digest in hex. Leaves are sorted by
    ``group`` (null first), then ``order``, then digest. Adds ``subroot`` (the
    root of the row's group), ``root`` and ``proof``, the steps for
    :func:`fold`. One row per input row; repeated rows are leaves of their own.
    An empty table gives no rows. All other columns are kept, whatever their
    names, but for columns named like the three added ones, which are replaced;
    columns must be of types that can be sorted.
    """
    rounds, columns = Rounds(rows.sparkSession, "manifest"), rows.columns
    keys = {f"key{k}": F.col(name) for k, name in enumerate([group, *order, "leaf"])}
    leaves = number_rows(rows.select(*(c.alias(name) for name, c in keys.items()), F.struct("*").alias("item")),
                         list(keys), "key0")
    leaves = leaves.select(
        F.col("head").alias("tree"), (F.col("place") - F.col("head")).alias("at"), "size",
        F.shiftleft("place", 6).alias("id"), F.lit(0).alias("height"), F.unhex("item.leaf").alias("digest"),
        F.lit(None).cast("binary").alias("subroot"), "item")
    lower, subroots = _levels(rounds.materialise(leaves), rounds)
    tops = number_rows(subroots.withColumn("subroot", F.col("digest")), ["tree"])
    upper, top = _levels(rounds.materialise(tops.select(
        F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(subroots.count()).alias("size"),
        "id", "height", "digest", "subroot", "item")), rounds)
    top = top.withColumn("up", F.col("id")).withColumn("proof", F.expr(
        "cast(array() as array<struct<before: binary, after: binary>>)"))
    links = reduce(DataFrame.unionByName, [*map(_links, lower + upper), top.select(
        "id", "up", "height", "digest", "subroot", "item", "proof")])
    root = top.select("digest", "height").first()
    paths = links.where("item is not null")
    inner = rounds.materialise(links.where("height > 0").drop("digest", "item"))
    span = 1
    while root and span < root["height"]:
        ahead = inner.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("subroot").alias("above"),
                             F.col("proof").alias("further"))

        def jump(nodes: DataFrame) -> DataFrame:
            return nodes.join(ahead, "up").withColumns({
                "up": F.col("next"), "subroot": F.coalesce("subroot", "above"),
                "proof": F.concat("proof", "further")}).drop("next", "above", "further")

        span *= 2
        paths, inner = jump(paths), rounds.materialise(jump(inner.where(F.col("height") >= span)))
    found = F.lit(root["digest"].hex() if root else None).cast("string")
    kept = [c for c in columns if c not in ("subroot", "root", "proof")]
    return paths.select(*(F.col("item")[c].alias(c) for c in kept),
                        F.coalesce(_hex(F.col("subroot")), found).alias("subroot"), found.alias("root"), "proof")
