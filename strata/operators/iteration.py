"""Materialised rounds for iterative jobs.

An iterative job (graph labels, rank vectors, ratings) writes each
round's state as a Parquet folder under the session's checkpoint folder and
reads it back. That cuts the lineage, so plans stay small however many
rounds run, and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_dir


class Rounds:
    """Numbered Parquet folders for one run's intermediate results."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self.n = 0

    def materialise(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.base}/round={self.n}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
