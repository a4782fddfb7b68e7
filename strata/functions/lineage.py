"""Audit and lineage columns stamped on loaded rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_METADATA_KEYS = ("pipeline_id", "run_id", "task_id", "processed_timestamp")


@dataclass(frozen=True)
class RunContext:
    """Identifiers of one pipeline run, stamped into the ``metadata`` map."""

    pipeline_id: str
    run_id: str
    task_id: str
    processed_timestamp: str

    def as_map(self):
        pairs = []
        for key in RUN_METADATA_KEYS:
            pairs += [F.lit(key), F.lit(getattr(self, key))]
        return F.create_map(*pairs)


def stamp_load_time(df: DataFrame, column: str = "ingestion_date") -> DataFrame:
    """Add the query's start time as ``column``, replacing an existing one in place.

    ``current_timestamp`` is fixed once per query, so every row of a load
    carries the same value.
    """
    return df.withColumn(column, F.current_timestamp())


def stamp_batch(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Add the constant text columns ``data_source`` and ``file_date``."""
    return df.withColumns({"data_source": F.lit(data_source), "file_date": F.lit(file_date)})


def stamp_run_metadata(df: DataFrame, run: RunContext, column: str = "metadata") -> DataFrame:
    """Add or replace the four-key run ``metadata`` map."""
    return df.withColumn(column, run.as_map())
