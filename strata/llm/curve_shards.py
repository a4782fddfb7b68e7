"""Shards that follow a Hilbert curve through several columns.

Each column is cut into equally filled cells, and the cells' coordinates give
a place on the curve. Neighbours on the curve are near in every column, so
each file of the sorted table spans narrow ranges of all of them, and readers
that filter on any of them skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.row_numbers import number_rows
from strata.llm.shared_files import working_folder
from strata.operators.iteration import Rounds

BITS = 5
LAW = "rows"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, a table of coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    side = top
    while side > 1:
        for i in range(n):
            flip = (x[i] & side) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] = np.where(flip, x[0] ^ (side - 1), x[0] ^ swap)
            x[i] ^= swap
        side >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, side = np.zeros_like(x[0]), top
    while side > 1:
        turn = np.where(x[n - 1] & side, turn ^ (side - 1), turn)
        side >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _edges(table: DataFrame, name: str, cells: int) -> np.ndarray:
    """Values that cut a column into equally filled cells, from the counts of all its values. Nulls are left out."""
    text = isinstance(table.schema[name].dataType, StringType)
    counts = (table.select((F.col(name) if text else F.col(name).cast("double")).alias("value"))
              .where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    # Each task holds a range of the values, so only the tasks' sums have to be strung together.
    counts = Rounds(table.sparkSession, "edges").materialise(
        counts.repartitionByRange("value").withColumn("task", F.spark_partition_id()))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counts.groupBy("task").agg(F.sum("n").alias("rows")).withColumn(
        "before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("task").orderBy("value"))
    total = tasks.agg(F.sum("rows")).first()[0]
    if not total:
        return np.array([], object if text else float)
    found = counts.join(F.broadcast(tasks), "task").withColumn("upto", upto).agg(
        *(F.min(F.when(F.col("upto") * cells >= total * k, F.col("value"))) for k in range(1, cells))).first()
    return np.array(list(found), object if text else float)


def curve_place(table: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """Each row's place on the curve through ``columns``. Nulls count as the least value."""
    edges = [_edges(table, name, 1 << bits) for name in columns]

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(e, v.fillna("" if e.dtype == object else -np.inf).to_numpy(e.dtype), side="left")
                 if len(e) else np.zeros(len(v), int) for e, v in zip(edges, values)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))
    return place(*(F.col(n) if isinstance(table.schema[n].dataType, StringType) else F.col(n).cast("double")
                   for n in columns))


def _with_slots(table: DataFrame) -> DataFrame:
    """Turn ``__position`` (task and row within it) into ``slot``, gapless from 0 in each shard.

    Only one row per task and shard is needed for that; the window runs over those.
    """
    table = table.withColumn("__task", F.shiftright("__position", 33))
    runs = table.groupBy("shard", "__task").agg(F.min("__position").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "__task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                         .alias("__shift"))
    # One row per task and shard: far fewer than a broadcast can hold, however many rows there are.
    return (table.join(F.broadcast(starts), ["shard", "__task"])
            .withColumn("slot", F.col("__position") + F.col("__shift")).drop("__task", "__shift", "__position"))


def write_shards(docs: DataFrame, folder: str, columns: list[str], shards: int) -> DataFrame:
    """Write ``(doc_id, text, ...)`` as ``shards`` folders along the curve through ``columns``.

    Shards hold equally many rows, give or take one, whatever the keys look
    like, also if rows repeat; equal texts with equal metadata lie side by side.
    Rows are sorted within each file, so its column ranges are narrow. Returns
    the table read back with ``shard`` and ``slot``, the row's place in its
    shard. Nulls sort first. An empty table gives no rows. All other columns are
    kept; columns named ``shard`` or ``slot`` are replaced.
    """
    spark, order = docs.sparkSession, ["__curve", "__crc", "__id", "__tie"]
    docs = docs.drop("shard", "slot")
    docs = docs.withColumns({
        "__curve": curve_place(docs, columns), "__crc": F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)),
        "__id": F.col("doc_id"), "__tie": F.lit(0).cast("long")})
    keys = number_rows(docs.select(*order), order)
    if not keys.groupBy(*order).count().where("count > 1").isEmpty():
        # Equal rows can only be cut apart by a number that stays with them.
        docs = Rounds(spark, "curve").materialise(docs.withColumn("__tie", F.monotonically_increasing_id()))
        keys = number_rows(docs.select(*order), order)
    count = keys.count()
    firsts = [count * k // shards for k in range(1, shards)]
    by_place = {r["place"]: r for r in keys.where(F.col("place").isin(firsts)).collect()}
    key, shard = F.struct(*order), F.lit(0)
    for first in firsts:
        if first in by_place:
            cut = F.struct(*(F.lit(by_place[first][c]).cast(docs.schema[c].dataType).alias(c) for c in order))
            shard += (key >= cut).cast("int")
    placed = (docs.withColumn("shard", shard).repartitionByRange("shard", *order)
              .sortWithinPartitions("shard", *order).withColumn("__position", F.monotonically_increasing_id()))
    placed.write.partitionBy("shard").parquet(folder)
    return _with_slots(spark.read.schema(placed.schema).parquet(folder)).drop(*order)


def curve_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Write the documents as shards along source, language and length, and report where each one lies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    written = write_shards(docs, working_folder(spark, "shards"), ["source", "lang", "n_chars"], shards)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"), F.lit(LAW).alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
