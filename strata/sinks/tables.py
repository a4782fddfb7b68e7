"""Table writers: replace, replace by partition, merge, and read back.

Tables are Parquet folders addressed by path, so they need no catalog and
work on any shared file system. A :class:`Layout` says how rows are laid
out in folders: by an ordinary column (a season), or by a hash bucket of
a fine-grained key (a race), which keeps the folder count fixed however
many races there are while still letting a write replace only the races
it touches.

Parquet has no transactions: a job assumes one writer per table and
recovers from a failure by running again. Merges stage their result
before replacing anything, and a rerun finishes from the staged copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.feeds import path_exists


@dataclass(frozen=True)
class Layout:
    """Folder layout of a table.

    ``column``: partition folders by this column's values.
    ``bucket_of``: partition by ``pmod(bucket_of, buckets)`` instead, kept in
    a hidden ``<bucket_of>_bucket`` column that readers drop.
    """

    column: str | None = None
    bucket_of: str | None = None
    buckets: int = 64

    @property
    def partition_column(self) -> str | None:
        if self.bucket_of:
            return f"{self.bucket_of}_bucket"
        return self.column

    def bucket_expr(self) -> Column:
        return F.pmod(F.coalesce(F.col(self.bucket_of), F.lit(0)), F.lit(self.buckets))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the layout column (if derived) and balance rows over write tasks."""
        part = self.partition_column
        if part is None:
            return df
        if self.bucket_of:
            df = df.withColumn(part, self.bucket_expr())
        # REBALANCE lets adaptive execution split a hot folder over several
        # tasks instead of sending one season to one task.
        df = df.hint("rebalance", part)
        sort_key = self.bucket_of or part
        return df.sortWithinPartitions(part, sort_key)


UNPARTITIONED = Layout()


def _writer(df: DataFrame, layout: Layout):
    writer = df.write.format("parquet")
    if layout.partition_column:
        writer = writer.partitionBy(layout.partition_column)
    return writer


def check_schema(df: DataFrame, expected_ddl: str) -> DataFrame:
    """Fail fast when a frame's columns or types differ from the declared ones.

    Returns the frame with its columns in the declared order.
    """
    spark = df.sparkSession
    expected = spark.createDataFrame([], expected_ddl).schema
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    extra = set(actual) - {f.name for f in expected.fields}
    if extra:
        problems.append("unexpected columns " + ", ".join(sorted(extra)))
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def write_overwrite(df: DataFrame, path: str, layout: Layout = UNPARTITIONED) -> None:
    """Create the table or replace all of its rows and its schema."""
    _writer(layout.prepare(df), layout).mode("overwrite").save(path)


def overwrite_partitions(df: DataFrame, path: str, layout: Layout) -> None:
    """Replace only the partitions present in ``df``; others survive.

    The first write creates the table. The dynamic mode is set as a writer
    option of this one path write, which keeps untouched partitions and
    leaves the session's own ``partitionOverwriteMode`` as it was, so
    concurrent writes in other threads are unaffected.
    """
    if layout.partition_column is None:
        raise ValueError("overwrite_partitions needs a partitioned layout")
    prepared = layout.prepare(df)
    (_writer(prepared, layout).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").save(path))


def clear_partitions(spark: SparkSession, path: str, ddl: str, layout: Layout, values: list) -> None:
    """Leave these partitions without rows; dynamic overwrite only replaces those it has rows for."""
    part = layout.partition_column
    empty = spark.createDataFrame([], ddl)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        empty.drop(part).write.mode("overwrite").parquet(f"{path}/{part}={name}")


def replace_partitions(df: DataFrame, touched: DataFrame, path: str, ddl: str, layout: Layout,
                       staging_path: str) -> None:
    """Replace the partitions listed in ``touched`` with the rows of ``df``; those without rows end up empty.

    ``touched`` has the layout's partition column, ``df`` no rows of other
    partitions. The rows are written to ``staging_path`` first, so ``df`` may
    read the table that it replaces a part of. Running again after a stop
    gives the same table.
    """
    spark, part = df.sparkSession, layout.partition_column
    write_overwrite(df, staging_path)
    rows = read_table(spark, staging_path, ddl)
    overwrite_partitions(rows, path, layout)
    filled = rows.select((layout.bucket_expr() if layout.bucket_of else F.col(part)).alias("filled")).distinct()
    emptied = touched.select(part).distinct().join(filled, F.col(part).eqNullSafe(F.col("filled")), "left_anti")
    clear_partitions(spark, path, ddl, layout, [r[0] for r in emptied.collect()])


def replace_changed_groups(df: DataFrame, groups: DataFrame, path: str, ddl: str, layout: Layout, staging_path: str,
                           apart_from: list[str]) -> None:
    """Bring the groups listed in ``groups`` up to date with ``df``, each replaced whole or not at all.

    A group is all rows with one value of ``layout.bucket_of``. Groups whose
    rows equal the stored ones, but for the columns ``apart_from``, keep their
    stored rows; a group without rows in ``df`` disappears.
    """
    spark, key, part = df.sparkSession, layout.bucket_of, layout.partition_column
    write_overwrite(df, f"{staging_path}_new")
    new = read_table(spark, f"{staging_path}_new", ddl)
    stored = spark.read.schema(f"{ddl}, {part} INT").parquet(path)
    content = [c for c in new.columns if c not in apart_from]
    sides = (new.select(*content, F.lit(1).alias("side"))
             .unionByName(stored.join(groups, key, "left_semi").select(*content, F.lit(-1).alias("side"))))
    write_overwrite(sides.groupBy(*content).agg(F.sum("side").alias("side")).where("side != 0").select(key).distinct(),
                    f"{staging_path}_changed")
    changed = spark.read.schema(new.select(key).schema).parquet(f"{staging_path}_changed")
    buckets = changed.select(layout.bucket_expr().alias(part)).distinct()
    survivors = stored.join(buckets, part, "left_semi").join(changed, key, "left_anti").select(new.columns)
    if not changed.isEmpty():
        replace_partitions(survivors.unionByName(new.join(changed, key, "left_semi").select(new.columns)), buckets,
                           path, ddl, layout, staging_path)


def read_table(spark: SparkSession, path: str, ddl: str, layout: Layout = UNPARTITIONED) -> DataFrame:
    """Read a table back by path with its declared schema and column order.

    A partition column is parsed with its declared type (a season stays an
    int, a batch date stays text); a derived bucket column is dropped.
    """
    schema_ddl = ddl
    if layout.bucket_of:
        schema_ddl = f"{ddl}, {layout.partition_column} INT"
    df = spark.read.schema(schema_ddl).parquet(path)
    names = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    return df.select(*names)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _mark_used(spark: SparkSession, staged: str) -> None:
    """Note inside a staged result that the table has it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{staged}/_used")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def _publish_staged(spark: SparkSession, staged: str, path: str, ddl: str, layout: Layout, whole: bool) -> None:
    rows = read_table(spark, staged, ddl, layout)
    if whole:
        write_overwrite(rows, path, layout)
    else:
        overwrite_partitions(rows, path, layout)
    _mark_used(spark, staged)


def _unpublished(spark: SparkSession, staged: str) -> bool:
    return path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/_used")


def discard_staged(spark: SparkSession, staging_path: str) -> None:
    """Leave out what a stopped merge had staged; for jobs that build their table anew."""
    for staged in (staging_path, f"{staging_path}_whole"):
        if _unpublished(spark, staged):
            _mark_used(spark, staged)


def upsert_by_key(spark: SparkSession, incoming: DataFrame, path: str, ddl: str, keys: list[str],
                  layout: Layout, staging_path: str) -> None:
    """Merge ``incoming`` into the table: replace rows with matching keys, insert the rest.

    Only partitions that the merge changes are rewritten: those of the new
    rows and, unless the layout column is one of the keys, those holding an
    old row with a matching key (a row that moves to another partition leaves
    its old one). Each gets its surviving old rows plus the new ones; an
    unpartitioned table is rewritten whole. Keys compare NULL-safe.

    The result is written to ``staging_path`` first and copied into the table
    from there. A run that stops while copying may leave the table damaged;
    the next merge first copies the staged result again, so no row is lost.
    """
    whole_stage = f"{staging_path}_whole"
    for staged, whole in ((staging_path, False), (whole_stage, True)):
        if _unpublished(spark, staged):
            _publish_staged(spark, staged, path, ddl, layout, whole)

    def replace_all(rows: DataFrame) -> None:
        write_overwrite(rows, whole_stage, layout)
        _publish_staged(spark, whole_stage, path, ddl, layout, whole=True)

    names = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    incoming = incoming.select(*names)
    part = layout.partition_column
    if not table_exists(spark, path):
        replace_all(incoming)
        return
    stored_ddl = f"{ddl}, {part} INT" if layout.bucket_of else ddl
    existing = spark.read.schema(stored_ddl).parquet(path)
    incoming_keys = incoming.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()

    def matches(df: DataFrame) -> list[Column]:
        return [df[k].eqNullSafe(incoming_keys[f"__{k}"]) for k in keys]

    if part is None:
        replace_all(existing.join(incoming_keys, matches(existing), "left_anti").select(*names).unionByName(incoming))
        return
    touched = (incoming.withColumn(part, layout.bucket_expr()) if layout.bucket_of else incoming).select(part)
    stays = (layout.bucket_of or layout.column) in keys
    if not stays:
        touched = touched.unionByName(existing.join(incoming_keys, matches(existing), "left_semi").select(part))
    touched = touched.distinct()
    in_touched = existing.join(touched, existing[part].eqNullSafe(touched[part]), "left_semi")
    survivors = in_touched.join(incoming_keys, matches(in_touched), "left_anti")
    write_overwrite(survivors.select(*names).unionByName(incoming), staging_path, layout)
    if not stays:
        # Dynamic overwrite cannot clear a partition that it writes no rows to,
        # so when a moved row leaves its old one empty, the table is rewritten.
        staged = spark.read.schema(stored_ddl).parquet(staging_path).select(part).distinct()
        if not touched.join(staged, touched[part].eqNullSafe(staged[part]), "left_anti").isEmpty():
            _mark_used(spark, staging_path)
            replace_all(existing.join(incoming_keys, matches(existing), "left_anti").select(*names)
                        .unionByName(incoming))
            return
    _publish_staged(spark, staging_path, path, ddl, layout, whole=False)


def write_parquet(df: DataFrame, path: str, layout: Layout = UNPARTITIONED) -> None:
    """Write a layer table as a plain Parquet folder, replacing earlier contents."""
    write_overwrite(df, path, layout)


def read_parquet(spark: SparkSession, path: str, ddl: str, layout: Layout = UNPARTITIONED) -> DataFrame:
    """Read a Parquet folder by path alone, with the declared schema."""
    return read_table(spark, path, ddl, layout)


def layer_databases(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Create one database per layer at its own location if missing, then list databases."""
    for name, location in locations.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return spark.sql("SHOW DATABASES")


def sql_over_table(df: DataFrame, view: str, season: int | None = None, season_column: str = "race_year") -> DataFrame:
    """SQL over a published table, whole or for one season bound as a parameter."""
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    if season is None:
        return spark.sql(f"SELECT * FROM `{view}`")
    return spark.sql(f"SELECT * FROM `{view}` WHERE `{season_column}` = :season", args={"season": int(season)})
