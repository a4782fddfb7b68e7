"""Data-quality reports: expectations, references, volumes, layer reconciliation.

Each check reports; none drops or repairs rows. Per table, all counts come
from one aggregate, so a feed is scanned once however many expectations
it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_expectations(feeds: Mapping[str, DataFrame],
                       specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Rows failing each named predicate, one row per (feed, expectation).

    ``specs`` holds ``(feed, expectation, failing_predicate)``; a predicate
    that is NULL counts as passing. Every spec gets a row, with 0 when no
    row fails.
    """
    by_feed: dict[str, list[tuple[str, Column]]] = {}
    for feed, name, failing in specs:
        by_feed.setdefault(feed, []).append((name, failing))
    parts = []
    for feed, checks in by_feed.items():
        aggs = [F.count(F.lit(1)).alias("total")]
        aggs += [F.count(F.when(failing, 1)).alias(f"f{i}") for i, (_, failing) in enumerate(checks)]
        counts = feeds[feed].agg(*aggs)
        stack = ", ".join(f"'{name}', f{i}" for i, (name, _) in enumerate(checks))
        parts.append(counts.selectExpr(f"'{feed}' AS feed",
                                       f"stack({len(checks)}, {stack}) AS (expectation, failed)",
                                       "total"))
    return _union_all(parts).select("feed", "expectation", F.col("failed").cast("bigint"),
                                    F.col("total").cast("bigint"))


def check_references(feeds: Mapping[str, DataFrame],
                     relationships: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id, per relationship.

    Reads each feed once as a child and once as a parent, however many
    relationships it has. References are counted before one anti join finds
    those without a parent in any batch. Every relationship gets a row.
    """
    refs, ids = {}, {}
    for k, (child, column, parent, parent_id) in enumerate(relationships):
        refs.setdefault(child, []).append(F.struct(F.lit(k).alias("k"), F.col(column).cast("string").alias("ref")))
        ids.setdefault(parent, []).append(F.struct(F.lit(k).alias("k"), F.col(parent_id).cast("string").alias("ref")))

    def stacked(columns: Mapping[str, list[Column]]) -> DataFrame:
        return _union_all([feeds[feed].select(F.inline(F.array(*c))) for feed, c in columns.items()])

    counted = stacked(refs).where(F.col("ref").isNotNull()).groupBy("k", "ref").agg(F.count(F.lit(1)).alias("n"))
    orphans = (counted.join(stacked(ids).distinct(), ["k", "ref"], "left_anti").groupBy("k")
               .agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")))
    names = counted.sparkSession.createDataFrame(
        [(k, child, column, parent) for k, (child, column, parent, _) in enumerate(relationships)],
        "k int, child string, column string, parent string")
    return names.join(orphans, "k", "left").select(
        "child", "column", "parent", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orphan_rows", "orphan_values")))


def feed_row_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table, one row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "rows")
             for name, df in feeds.items()]
    return _union_all(parts)


def reconcile_layers(spark: SparkSession, pairs: Sequence[tuple[str, str, str, str, Sequence[str]]],
                     ) -> DataFrame:
    """Compare row counts and target key uniqueness for each (source, target) pair.

    ``pairs`` holds ``(source_name, source_path, target_name, target_path,
    key_columns)``. A table that cannot be read gives its pair a row with
    the error text, NULL counts and both flags false, instead of failing.
    Each pair is read here, so a file that turns out damaged is reported too.
    """
    rows = []
    for source_name, source_path, target_name, target_path, keys in pairs:
        try:
            source_count = spark.read.parquet(source_path).count()
            target = spark.read.parquet(target_path)
            # Without keys all rows are one group, which is no sign of repeats.
            total, most = (target.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
                           .agg(F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.max("c"), F.lit(0))).first())
            rows.append((source_name, target_name, source_count, total, source_count == total,
                         bool(keys) and most > 1, None))
        except Exception as exc:  # a missing or unreadable table is reported, not raised
            rows.append((source_name, target_name, None, None, False, False, str(exc).split("\n")[0]))
    return spark.createDataFrame(
        rows, "source_table STRING, target_table STRING, source_count BIGINT, target_count BIGINT, "
              "row_match BOOLEAN, has_duplicates BOOLEAN, error STRING")
