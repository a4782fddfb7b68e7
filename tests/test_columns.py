"""What the column functions promise, on rows made for it."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.columns import (
    combine_date_time,
    duration_minutes,
    duration_text_ms,
    flatten_name,
    lap_time_ms,
    rounded_ratio,
    utc_date,
    utc_hour_start,
)
from strata.functions.lineage import RunContext, stamp_load_time, stamp_run_metadata
from strata.operators.relational import filter_in_values


def test_trip_duration_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1, 0, 1, 30)),
         (dt.datetime(2025, 4, 10, 10, 0, 0, 900000), dt.datetime(2025, 4, 10, 10, 1, 0, 100000)),
         (dt.datetime(2025, 4, 11, 9, 0), dt.datetime(2025, 4, 11, 8, 55)),
         (dt.datetime(2025, 4, 11, 9, 0), None)],
        "start_timestamp timestamp, end_timestamp timestamp")
    got = [r[0] for r in df.select(duration_minutes("start_timestamp", "end_timestamp")).collect()]
    assert got == [2.5, 1.0, -5.0, None]


def test_timestamp_to_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59),), (None,)], "at timestamp")
    assert [r[0] for r in df.select(utc_date("at")).collect()] == [dt.date(2024, 2, 29), None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        late = spark.sql("SELECT TIMESTAMP'2025-04-10 23:30:00' AS ts")  # local time, 03:30 UTC next day
        assert late.select(utc_date("ts")).first()[0] == dt.date(2025, 4, 11)
        assert late.select(utc_hour_start("ts").cast("long")).first()[0] == 1744342200 - 1800
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_combine_date_time_rejects_bad_times(spark):
    rows = [("2021-03-28", "15:00:00"), ("2021-03-28", "\\N"), ("2021-03-28", "14:00"),
            ("2021-03-28", "TBC"), ("2021-03-28", "1400"), ("2021-03-28", "24:30:00"),
            ("2021-03-28", None), ("2021-03-28", "23:59:59")]
    df = spark.createDataFrame(rows, "d string, t string").withColumn("d", F.to_date("d"))
    got = [r[0] for r in df.select(combine_date_time("d", "t").cast("long")).collect()]
    day = 1616889600
    assert got == [day + 15 * 3600, None, None, None, None, None, None, day + 86399]


def test_flatten_name_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame([((" Ann", "Lee "),), (("Bo", None),), ((None, "Cy"),)],
                               "name struct<forename:string,surname:string>")
    assert [r[0] for r in df.select(flatten_name("name")).collect()] == [" Ann Lee ", None, None]


def test_lap_and_duration_text(spark):
    df = spark.createDataFrame([("1:17.654",), ("25.996",), ("1:02.500",), ("\\N",), ("",), (None,),
                                ("123.400",), ("1:60.000",)], "t string")
    laps = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert laps == [77654, None, 62500, None, None, None, None, None]
    stops = [r[0] for r in df.select(duration_text_ms("t")).collect()]
    assert stops == [77654, 25996, 62500, None, None, None, 123400, None]


def test_rounded_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (61, 60), (20, 60 * 2), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.13, -0.13, 1.02, 0.17, 0.0, None]


def test_load_time_replaces_an_older_stamp_in_place(spark):
    df = spark.range(2).selectExpr("timestamp'2001-01-01' AS ingestion_date", "id")
    out = stamp_load_time(df)
    assert out.columns == ["ingestion_date", "id"]
    assert {r.ingestion_date.year > 2001 for r in out.collect()} == {True}


def test_filter_in_values_edges(spark):
    df = spark.createDataFrame([(2020,), (2021,), (None,)], "y int")
    assert filter_in_values(df, "y", []).count() == 0
    assert filter_in_values(df, "y", [2021, 2021, None]).count() == 1


def test_run_metadata_has_four_keys(spark):
    df = spark.createDataFrame([(1,)], "x int")
    run = RunContext("p", "r", "t", "2025-06-01T00:00:00")
    meta = stamp_run_metadata(df, run).first()["metadata"]
    assert meta == {"pipeline_id": "p", "run_id": "r", "task_id": "t",
                    "processed_timestamp": "2025-06-01T00:00:00"}
