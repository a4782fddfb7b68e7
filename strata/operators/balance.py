"""Running balances of timed changes, such as bikes at a station or on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(changes: DataFrame, keys: list[str], step_minutes: int = 1) -> DataFrame:
    """Lowest, highest and last running sum of ``change`` in order of ``at``, per ``keys``.

    The sum starts at 0, which counts as a value; changes at the same moment
    count together. Each step of ``step_minutes`` is summed up by itself first
    and the steps are then strung together, so no task sorts all changes of a
    busy key. Longer steps leave fewer sums to string together; a step of one
    key should hold no more changes than a task can sort.
    Returns ``(keys, lowest, highest, net)``.
    """
    # Ordered by time alone, the window's frame ends with the last change of the same moment.
    within = Window.partitionBy(*keys, "step").orderBy("at")
    steps = (changes.withColumn("step", F.expr(f"unix_micros(at) div {step_minutes * 60_000_000}"))
             .withColumn("sum", F.sum("change").over(within)).groupBy(*keys, "step")
             .agg(F.min("sum").alias("low"), F.max("sum").alias("high"), F.sum("change").alias("net")))
    earlier = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return (steps.withColumns({"low": carried + F.col("low"), "high": carried + F.col("high")}).groupBy(*keys)
            .agg(F.least(F.lit(0), F.min("low")).cast("bigint").alias("lowest"),
                 F.greatest(F.lit(0), F.max("high")).cast("bigint").alias("highest"),
                 F.sum("net").cast("bigint").alias("net")))
