"""Snapshot changes on a small history, and the demand forecast against the plain mean."""

import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import trips
from strata.plans.racing import _feed_changes


def test_records_added_changed_removed_and_back(spark):
    rows = spark.createDataFrame([
        (1, "a", None, "d1"), (1, "a", None, "d1"), (1, "a", 5, "d2"), (1, "b", None, "d3"),
        (2, "x", 1, "d1"), (2, "x", 1, "d3"),
        (3, "y", 1, "d2"), (3, "y", 1, "d3"), (None, "z", 1, "d2")], "id long, Name string, alt int, file_date string")
    got = {tuple(r)[1:4]: r.changed_columns for r in _feed_changes(rows, "feed", "id").collect()}
    assert got == {("1", "d2", "changed"): ["alt"], ("1", "d3", "changed"): ["alt", "Name"],
                   ("2", "d2", "removed"): [], ("2", "d3", "added"): [], ("3", "d2", "added"): []}
    assert _feed_changes(rows.limit(0), "feed", "id").count() == 0


@pytest.mark.parametrize(("size", "most"), [("sf0.001", 1.05), ("sf0.01", 0.9), ("sf0.1", 0.5)])
def test_forecast_beats_the_station_mean(spark, data_root, size, most):
    source = os.path.join(data_root, size)
    got = trips.station_demand_forecast(spark, source)
    past = trips.hourly_station_departures(spark, source).where(
        "hour_start >= '2025-06-01' and hour_start < '2025-06-24'")
    means = past.groupBy("start_station_id").agg((F.sum("departures") / (23 * 24)).alias("mean"))
    error, plain, rows, stations = got.join(means, "start_station_id").agg(
        F.sum((F.col("predicted") - F.col("departures")) ** 2), F.sum((F.col("mean") - F.col("departures")) ** 2),
        F.count("predicted"), F.countDistinct("start_station_id")).first()
    assert rows == got.count() == stations * 7 * 24
    assert error / plain <= most
