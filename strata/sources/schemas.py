"""Fixed schemas of the raw inputs, as DDL strings.

Ids are 64-bit integers. ``file_date`` is never part of a landing file: it
is the name of the batch folder and is added on load.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

RACING_SCHEMAS: dict[str, str] = {
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    "lap_times": (
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
}

RACING_FEED_NAMES = tuple(RACING_SCHEMAS)

TRIPS_DDL = (
    "ride_id STRING, rideable_type STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "start_station_name STRING, start_station_id STRING, end_station_name STRING, "
    "end_station_id STRING, start_lat DOUBLE, start_lng DOUBLE, end_lat DOUBLE, "
    "end_lng DOUBLE, member_casual STRING"
)


@lru_cache(maxsize=None)
def schema_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(ddl)


def with_file_date(ddl: str) -> str:
    """The DDL of a racing feed as archived: its columns plus ``file_date``."""
    return ddl + ", file_date STRING"
