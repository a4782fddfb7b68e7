"""The manifest against a tree built in plain Python, on small rows made up for the tests."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from strata.llm.manifest import digest, fold, proof_digest, prove
from strata.llm.row_numbers import number_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of ``[(digest, rows below)]`` and, per row, its siblings and its path's digests around it."""
    proofs = {row: [] for _, rows in nodes for row in rows}
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, rows) in enumerate(run):
                for row in rows:
                    proofs[row].append("".join(d for j, (d, _) in enumerate(run) if j != k))
        nodes = [(sha("".join(d for d, _ in run)), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0][0], proofs


def expected(rows):
    """``{key: (subroot, root, proof digest)}`` for ``[(key, group, leaf)]``."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [(g, list(part)) for g, part in groupby(rows, key=lambda r: r[1])]
    lower = {g: tree([(leaf, [key]) for key, _, leaf in part]) for g, part in groups}
    root, upper = tree([(lower[g][0], [g]) for g, _ in groups])
    return {key: (lower[g][0], root, sha("".join(lower[g][1][key] + upper[g]))) for key, g, _ in rows}


def check(spark, rows):
    table = spark.createDataFrame([(k, g, f"text {k}") for k, g in rows], "k long, g string, t string")
    found = prove(table.withColumn("leaf", digest("k", "t")), "g", ["k"])
    got = {r[0]: tuple(r)[1:] for r in found.select(
        "k", "subroot", "root", proof_digest(F.col("proof")), "leaf", fold(F.col("leaf"), F.col("proof"))).collect()}
    leaves = {k: sha(f"{len(str(k))}:{k}{5 + len(str(k))}:text {k}") for k, _ in rows}
    want = expected([(k, g, leaves[k]) for k, g in rows])
    assert got == {k: (*want[k], leaves[k], want[k][1]) for k in want}


def test_proofs_match_a_plain_tree(spark):
    # One group holds most rows; others hold one or two; one has no name.
    check(spark, [(k, "hot" if k % 4 else ["é", "b", None, "B", ""][k % 5] if k < 60 else "hot") for k in range(500)])
    check(spark, [(k, f"g{k:03}") for k in range(40)])
    check(spark, [(k, None) for k in range(7)])
    check(spark, [(1, "alone")])


def test_odd_rows(spark, odd, empty):
    leaves = odd.unionByName(odd).withColumns({"leaf": digest(*odd.columns), "proof": F.lit("own"), "size": F.lit(1)})
    rows = prove(leaves, "source", ["doc_id"])
    assert rows.columns == [*odd.columns, "leaf", "size", "subroot", "root", "proof"]
    assert rows.where(fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 2 * odd.count()
    # A changed row no longer leads to the root.
    changed = digest(*(F.lit("changed") if c == "text" else c for c in odd.columns))
    assert rows.where(fold(changed, F.col("proof")) == F.col("root")).count() == 0
    assert prove(empty.withColumn("leaf", digest("text")), "source", ["doc_id"]).count() == 0


def test_numbers_are_gapless_in_hot_groups(spark):
    rows = spark.range(3000).select((F.when(F.col("id") % 3 == 0, F.col("id") % 50)).alias("g"), "id", F.lit(0).alias("place"))
    got = [tuple(r) for r in number_rows(rows.repartition(7), ["g", "id"], "g").orderBy("place")
           .select("place", "g", "id", "head", "size").collect()]
    plain = sorted((r["g"] is not None, r["g"] or 0, r["id"]) for r in rows.collect())
    assert [(r[0], r[1] is not None, r[1] or 0, r[2]) for r in got] == [(k, *r) for k, r in enumerate(plain)]
    first = {}
    for place, g, *_ in got:
        first.setdefault(g, place)
    assert all(r[3] == first[r[1]] and r[4] == sum(x[1] == r[1] for x in got) for r in got)
