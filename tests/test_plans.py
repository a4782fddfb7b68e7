"""Plan checks: filters reach the Parquet scan, unused columns are pruned, no Python UDFs run."""

import os

from strata.jobs import racing, trips
from strata.operators.balance import running_extremes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_rows_filter_is_pushed_into_the_scan(spark, data_root):
    plan = _plan(trips.late_trip_rows(spark, os.path.join(data_root, "sf0.001")))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "LessThan(started_at" in pushed


def test_unused_columns_are_pruned(spark, data_root):
    plan = _plan(racing.grid_to_finish_gains(spark, os.path.join(data_root, "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fastestLapTime" not in schema and "statusId" not in schema


def test_no_python_udfs_in_standings_or_trip_gold(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for df in (racing.driver_standings(spark, source), trips.daily_station_performance(spark, source),
               trips.top_routes_daily(spark, source), racing.championship_leader_by_round(spark, source)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_running_balances_shuffle_each_change_once(spark):
    changes = spark.createDataFrame([], "station STRING, at TIMESTAMP, change INT")
    plan = _plan(running_extremes(changes, ["station"]))
    # One shuffle brings together the changes of a step, the other the steps of a key.
    assert plan.count("Exchange hashpartitioning") == 2


def test_stock_needs_find_distinct_rides_once(spark, data_root):
    plan = _plan(trips.station_stock_needs(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning(ride_id") == 1


def test_station_directory_shuffles_uses_once(spark, data_root):
    plan = _plan(trips.station_directory(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning(ride_id") == 1
    # Names are normalised once they are counted, not for every use of a station.
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan
