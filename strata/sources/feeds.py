"""Feed specifications and typed readers for the raw inputs.

A :class:`Feed` says how one input arrives: its file or folder name inside
a dated landing batch, its format, the reader options and the fixed schema.
Schemas are always given on read; nothing is inferred, so a column keeps
its declared type whatever the files hold, and a field that does not parse
becomes NULL while the row stays (Spark's permissive mode).

Landing layout for the racing feeds: ``<landing_root>/<file_date>/<file>``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import RACING_SCHEMAS, TRIPS_DDL, schema_of


@dataclass(frozen=True)
class Feed:
    """How one raw input arrives."""

    name: str
    file: str
    format: str
    schema_ddl: str
    options: dict = field(default_factory=dict)
    id_column: str | None = None

    @property
    def schema(self) -> StructType:
        return schema_of(self.schema_ddl)

    def batch_path(self, landing_root: str, file_date: str) -> str:
        return f"{landing_root.rstrip('/')}/{file_date}/{self.file}"


# The eight racing feeds of one landing batch, with the format each arrives in.
RACING_FEEDS: dict[str, Feed] = {
    "circuits": Feed("circuits", "circuits.csv", "csv", RACING_SCHEMAS["circuits"],
                     {"header": "true"}, "circuitId"),
    "races": Feed("races", "races.csv", "csv", RACING_SCHEMAS["races"],
                  {"header": "true"}, "raceId"),
    "constructors": Feed("constructors", "constructors.json", "json",
                         RACING_SCHEMAS["constructors"], {}, "constructorId"),
    "drivers": Feed("drivers", "drivers.json", "json", RACING_SCHEMAS["drivers"], {}, "driverId"),
    "results": Feed("results", "results.json", "json", RACING_SCHEMAS["results"], {}, "resultId"),
    "pit_stops": Feed("pit_stops", "pit_stops.json", "json", RACING_SCHEMAS["pit_stops"],
                      {"multiLine": "true"}, "raceId"),
    "lap_times": Feed("lap_times", "lap_times", "csv", RACING_SCHEMAS["lap_times"],
                      {"header": "false"}, "raceId"),
    "qualifying": Feed("qualifying", "qualifying", "json", RACING_SCHEMAS["qualifying"],
                       {"multiLine": "true"}, "qualifyId"),
}

# Reader options that keep text exactly as sent: no trimming, and an empty
# quoted field stays empty text rather than NULL.
_CSV_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_files(spark: SparkSession, path: str | list[str], fmt: str, schema: StructType | str,
               options: dict | None = None) -> DataFrame:
    """Typed scan of CSV or JSON files (one file, a folder or a glob)."""
    opts = dict(options or {})
    if fmt == "csv":
        opts = {**_CSV_TEXT_OPTIONS, **opts}
    reader = spark.read.format(fmt).schema(schema).options(**opts)
    return reader.load(path)


def scan_dated_batch(spark: SparkSession, landing_root: str, file_date: str, feed: str | Feed) -> DataFrame:
    """Read one feed from one dated landing folder only.

    Files of other batches are never listed. A batch folder without this
    feed gives an empty, correctly typed table.
    """
    spec = RACING_FEEDS[feed] if isinstance(feed, str) else feed
    path = spec.batch_path(landing_root, file_date)
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return read_files(spark, path, spec.format, spec.schema, spec.options)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# The CSV form of the trip export, for writing and reading. Text is kept to the letter: quotes are doubled, so
# backslashes mean themselves, and line breaks may stand in quotes. Times carry microseconds and UTC.
TRIP_CSV = {
    "header": "true", "multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
}
# Nothing between two commas is NULL, a pair of quotes is empty text. The reader tells them apart only if NULL has a
# mark of its own, which no text may equal; this one is no character.
_NO_TEXT = "\uffff"


def read_trip_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The trip export with its fixed 13-column schema (CSV as in ``TRIP_CSV`` by default).

    Quoted line breaks keep a CSV file from being split, so a large export
    should come as many files.
    """
    if fmt == "parquet":
        return spark.read.schema(TRIPS_DDL).parquet(path)
    return read_files(spark, path, fmt, TRIPS_DDL, TRIP_CSV | {"nullValue": _NO_TEXT} if fmt == "csv" else {})
