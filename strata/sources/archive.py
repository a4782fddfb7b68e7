"""The raw archive: every feed as one Parquet table holding all batches.

Racing tables carry ``file_date``, the landing batch each row came in.
Reading goes through :func:`raw_table`, which gives the fixed schema on
read so a column always has its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import RACING_SCHEMAS, TRIPS_DDL, with_file_date

ARCHIVE_SCHEMAS: dict[str, str] = {
    **{name: with_file_date(ddl) for name, ddl in RACING_SCHEMAS.items()},
    "trips": TRIPS_DDL,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One archived feed, all batches, with its declared schema."""
    ddl = ARCHIVE_SCHEMAS.get(name)
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(table_path(source_dir, name))
