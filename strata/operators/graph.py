"""Graph algorithms on edge tables: connected components and PageRank.

Both iterate DataFrame joins and aggregations, so every round runs on the
cluster; only one small row per round (whether labels changed, the change
in ranks) comes back to the driver to decide whether to stop.

Each step reads the previous step's result once: the edge table carries a
self-loop per node, so one join brings both a node's own value and its
neighbours' values, and the plan grows by one join per step. Results are
written as Parquet into the session's checkpoint folder every few steps
and read back, which cuts the lineage, so a long run neither grows its
plan without bound nor recomputes from the start after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.iteration import Rounds


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its component.

    ``nodes(node)``; ``edges(src, dst)`` read as undirected. Alternates two
    steps until the links no longer change: each node hands its larger
    neighbours to its smallest neighbour, then each node hands all its
    smaller neighbours, and itself, to the smallest of them. Every component
    ends as a star around its smallest id. The number of rounds grows with
    the log of the component size, also on long chains, and there is no cap.
    Returns ``(node, component)``, one row per distinct node.
    """
    rounds = Rounds(nodes.sparkSession, "components")
    links = rounds.materialise(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        links = rounds.materialise(
            both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = rounds.materialise(
            links.join(least, "u").where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return (nodes.select("node").distinct()
            .join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_steps: int = 2000, steps_per_round: int = 10) -> DataFrame:
    """PageRank over weighted directed edges, with dangling mass spread evenly.

    ``nodes(node)``; ``edges(src, dst, weight)`` with positive weights.
    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / out(u)
    + sum over dangling u of rank(u) / N).

    Because dangling mass goes back uniformly, like the teleport term, the
    ranks are the normalised fixed point of x = (1 - d) / N + d * P'x with
    dangling mass simply dropped: both equal a constant times
    (I - d P')^-1 1. That iteration needs no global sum per step, so
    ``steps_per_round`` steps run as one plan between checks. Iterates until
    the L1 change over a round is below ``tol``, then normalises to sum 1.
    Returns ``(node, rank)``.
    """
    spark = nodes.sparkSession
    rounds = Rounds(spark, "pagerank")
    vertices = nodes.select("node").distinct()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = rounds.materialise(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .unionByName(vertices.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                     F.lit(0.0).alias("p"))))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "node STRING, rank DOUBLE")
    teleport = F.lit((1.0 - damping) / n)
    x = vertices.select("node", F.lit(1.0 / n).alias("x"))
    steps = 0
    while steps < max_steps:
        start = x
        for _ in range(steps_per_round):
            x = (links.join(x, links.src == x.node).groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("x") * F.col("p")).alias("inflow"))
                 .select("node", (teleport + F.lit(damping) * F.col("inflow")).alias("x")))
        steps += steps_per_round
        x = rounds.materialise(x)
        delta = (x.join(start.withColumnRenamed("x", "x0"), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("x0")))).first()[0])
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {steps} steps")
    total = x.select(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
