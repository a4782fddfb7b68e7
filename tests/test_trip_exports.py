"""Trip loads from CSV, with quarantine and by export, on rows made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.jobs import trips
from strata.plans import trips as T
from strata.session import TableStore, session_conf
from strata.sources.feeds import TRIP_CSV
from strata.sources.schemas import TRIPS_DDL

NAMES = ['plain', "", None, ' both ends ', 'a, "quoted", name', "back\\slash\\", 'ends with "', '"', "\\N", "two\nlines",
         "return\r\nand\rmore", "Café́", "#note", "'", ",", "\t", "null"]


def _trips(spark, rides):
    """``rides`` holds (id, start, end in microseconds, station name)."""
    start = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

    def at(us):
        return None if us is None else start + dt.timedelta(microseconds=us)
    return spark.createDataFrame([(i, "classic_bike", at(a), at(b), name, name, name, name, 0.1 + k / 3, -73.9, None, 1e-7, "member")
                                  for k, (i, a, b, name) in enumerate(rides)], TRIPS_DDL)


def test_csv_export_returns_every_value(spark, scratch_dir):
    rows = _trips(spark, [(f"r{k}", 1 + 7 * k, 61_234_567 + k, name) for k, name in enumerate(NAMES)] * 2)
    for zone in ("UTC", "America/New_York"):
        folder, store = f"{scratch_dir}/{zone[:3]}", TableStore(f"{scratch_dir}/{zone[:3]}-store")
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            rows.write.options(**TRIP_CSV).csv(folder)
        with session_conf(spark, {"spark.sql.session.timeZone": "Asia/Kolkata" if zone == "UTC" else "UTC"}):
            got = trips.load_trips_csv(spark, folder, store)
            assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0
    assert spark.read.parquet(store.path("gold", "daily_ride_summary")).first().total_trips == 2 * len(NAMES)


def test_both_gold_tables_come_from_one_read_of_silver(spark, scratch_dir, monkeypatch):
    day, store, plans = 24 * 3600 * 1_000_000, TableStore(scratch_dir), {}
    rides = [("a", 0, 90_500_000, "x"), ("a", 0, 90_500_000, "x"), ("b", 5, 61_000_000, None), (None, 7, 8_000_000, "y"),
             ("c", 9, None, "y"), ("d", day, None, " x"), ("e", 2 * day, day, ""), (None, 3 * day, None, None)]
    write = trips.write_overwrite

    def noted(df, path):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path)
    monkeypatch.setattr(trips, "write_overwrite", noted)
    tables = trips.load_trip_layers(spark, _trips(spark, rides), trips.MANUAL_RUN, store)
    for name, build in (("daily_ride_summary", T.daily_ride_summary), ("daily_station_performance", T.daily_station_performance)):
        assert "InMemoryTableScan" in plans[store.path("gold", name)]
        got, want = tables[name], build(tables["trips_silver"])
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_quarantine_takes_rows_that_break_rules(spark, scratch_dir):
    minute = 60_000_000
    rides = [("a", 0, minute, "x"), ("a", 0, minute, "x"), ("a", 0, minute, "x"), ("b", 5 * minute, minute, "x"),
             ("c", 0, None, None), (None, 0, minute, "x"), (None, 0, minute, "x"), ("d", 0, 0, " late ")]
    rows, store = _trips(spark, rides).withColumn("start_lat", F.lit(1.0)), TableStore(scratch_dir)
    kept_out, counts = trips.load_trips_checked(spark, rows, store)
    assert sorted((r.ride_id or "", *r.reasons) for r in kept_out.collect()) == [
        ("", "ride_id_present"), ("", "ride_id_present"), ("a", "ride_id_once"), ("a", "ride_id_once"),
        ("b", "non_negative_duration"), ("c", "end_present")]
    assert counts == {"accepted": 2, "quarantined": 6, "end_present": 1, "non_negative_duration": 1,
                      "ride_id_once": 2, "ride_id_present": 2}
    assert {r.ride_id for r in spark.read.parquet(store.path("silver", "trips")).collect()} == {"a", "d"}
    assert spark.read.parquet(store.path("gold", "daily_ride_summary")).first().total_trips == 2


def test_exports_merge_without_their_rows(spark, scratch_dir):
    store, day = TableStore(scratch_dir), 24 * 3600 * 1_000_000
    first = [(f"a{k}", k % 3 * day, k % 3 * day + (k * k % 97) * 1_000_000, f"s{k % 4}") for k in range(100)]
    wrong = [("w", 0, 9 * day, "s0")]
    second = [(f"b{k}", k % 2 * day, None if k % 5 else k % 2 * day + k * 1_500_000, None) for k in range(60)]
    for name, rides in (("one", first), ("two", wrong), ("two", second), ("one", first)):
        got = trips.merge_trip_export(spark, _trips(spark, rides), name, store)
    silver = T.trips_silver(_trips(spark, first + second), trips.MANUAL_RUN)
    plain = T.daily_ride_summary(silver)
    assert got.columns == [*plain.columns, "median_trip_duration_mins", "p95_trip_duration_mins"]
    same = got.select(plain.columns)
    assert same.exceptAll(plain).count() == 0 and plain.exceptAll(same).count() == 0
    stations, want = spark.read.parquet(store.path("gold", "daily_station_performance")), T.daily_station_performance(silver)
    assert stations.exceptAll(want).count() == 0 and want.exceptAll(stations).count() == 0
    for r in got.collect():
        times = sorted(x.trip_duration_mins for x in silver.where(F.col("trip_start_date") == r.trip_start_date).collect()
                       if x.trip_duration_mins is not None)
        assert r.median_trip_duration_mins == times[math.ceil(0.5 * len(times)) - 1]
        assert r.p95_trip_duration_mins == times[math.ceil(0.95 * len(times)) - 1]
