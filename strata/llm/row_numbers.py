"""Gapless numbers for sorted rows, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.iteration import Rounds


def number_rows(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """Sort the rows by ``order`` and add ``place``, their number from 0. Nulls come first.

    With ``group``, the first column of ``order``, also adds ``head``, the place
    of the group's first row, and ``size``, its number of rows. The sorted rows
    are written, so the numbers stay when a task runs again. Only one row per
    task (and group in it) is counted and joined back, so a group may hold any
    share of the rows. Columns named ``place``, ``head``, ``size`` or ``task``
    are replaced.
    """
    rounds, task = Rounds(rows.sparkSession, "numbered-rows"), F.shiftright("place", 33)
    keys = ["task", *([group] if group else [])]
    # Sorting samples its input first, so that is written too.
    rows = rounds.materialise(rows.drop("place", "head", "size", "task"))
    rows = rounds.materialise(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                              .withColumn("place", F.monotonically_increasing_id())).withColumn("task", task)
    runs = rows.groupBy(*keys).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = runs.groupBy("task").agg(F.sum("n").alias("n")).select(
        "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.shiftleft("task", 33)).alias("shift"))
    runs = runs.join(tasks, "task")
    if group:
        whole = Window.partitionBy(group)
        runs = runs.withColumns({"head": F.min(F.col("first") + F.col("shift")).over(whole),
                                 "size": F.sum("n").over(whole)})
    runs = runs.drop("first", "n").withColumnsRenamed({key: f"__{key}" for key in keys})
    found = rows.join(runs, [rows[key].eqNullSafe(runs[f"__{key}"]) for key in keys])
    return found.withColumn("place", F.col("place") + F.col("shift")).drop(
        "task", "shift", *(f"__{key}" for key in keys))
