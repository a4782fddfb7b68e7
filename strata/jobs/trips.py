"""Runnable trip jobs over an archive folder holding the trip export.

``source_dir`` holds ``trips.parquet``, one month's export. Jobs that
publish a layer write it to the store of :func:`strata.session.store_for`
and return it as read back from there.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import RunContext
from strata.plans import trips as T
from strata.session import TableStore, checkpoint_dir, store_for
from strata.sinks.tables import Layout, read_table, replace_partitions, write_overwrite
from strata.sources.archive import raw_table, table_path
from strata.sources.feeds import read_trip_export
from strata.sources.schemas import TRIPS_DDL

# Run identifiers used when a job is started by hand rather than by a scheduler.
MANUAL_RUN = RunContext(pipeline_id="trips", run_id="manual", task_id="manual",
                        processed_timestamp="manual")


def export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip export as delivered, schema read from the files (validated by bronze)."""
    return spark.read.parquet(table_path(source_dir, "trips"))


def trips_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, "trips")


def load_trips_bronze(spark: SparkSession, source_dir: str, store: TableStore,
                      run: RunContext = MANUAL_RUN) -> DataFrame:
    path = store.path("bronze", "trips")
    write_overwrite(T.trips_bronze(export(spark, source_dir), run), path)
    return read_table(spark, path, T.TRIPS_BRONZE_DDL)


def load_trips_silver(spark: SparkSession, source_dir: str, store: TableStore,
                      run: RunContext = MANUAL_RUN, bronze: DataFrame | None = None) -> DataFrame:
    path = store.path("silver", "trips")
    src = bronze if bronze is not None else T.trips_bronze(export(spark, source_dir), run)
    write_overwrite(T.trips_silver(src, run), path)
    return read_table(spark, path, T.TRIPS_SILVER_DDL)


def _silver_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.trips_silver(T.trips_bronze(export(spark, source_dir), MANUAL_RUN), MANUAL_RUN)


def _gold(spark, source_dir, store, name, builder, ddl, silver=None):
    path = store.path("gold", name)
    write_overwrite(builder(silver if silver is not None else _silver_from_raw(spark, source_dir)), path)
    return read_table(spark, path, ddl)


def trips_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export into bronze trips with run metadata, replacing rows and schema."""
    return load_trips_bronze(spark, source_dir, store_for(spark, source_dir, "trips_bronze"))


def trips_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive silver trips (duration, start day) and replace the table."""
    return load_trips_silver(spark, source_dir, store_for(spark, source_dir, "trips_silver"))


def daily_ride_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold daily ride summary."""
    return _gold(spark, source_dir, store_for(spark, source_dir, "daily_ride_summary"), "daily_ride_summary", T.daily_ride_summary,
                 T.DAILY_RIDE_SUMMARY_DDL)


def daily_station_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold daily station performance table."""
    return _gold(spark, source_dir, store_for(spark, source_dir, "daily_station_performance"), "daily_station_performance", T.daily_station_performance,
                 T.DAILY_STATION_PERFORMANCE_DDL)


def load_trip_layers(spark: SparkSession, rows: DataFrame, run: RunContext, store: TableStore) -> dict[str, DataFrame]:
    """Take export rows through bronze, silver and both gold tables, each from the table before.

    A failing step raises, so later steps never run on stale tables.
    """
    path = store.path("bronze", "trips")
    write_overwrite(T.trips_bronze(rows, run), path)
    bronze = read_table(spark, path, T.TRIPS_BRONZE_DDL)
    return {"trips_bronze": bronze} | load_rides(spark, bronze, run, store)


def load_rides(spark: SparkSession, bronze: DataFrame, run: RunContext, store: TableStore) -> dict[str, DataFrame]:
    """Silver trips and both daily gold tables from bronze rows.

    Silver is read once for both gold tables: its totals per day and station
    are kept on the executors' disks until both are written.
    """
    silver = load_trips_silver(spark, "", store, run, bronze=bronze)
    totals = T.ride_totals(silver, "trip_start_date", "start_station_name").persist(StorageLevel.DISK_ONLY)
    try:
        return {"trips_silver": silver,
                "daily_ride_summary": _gold(spark, "", store, "daily_ride_summary",
                                            partial(T.daily_ride_summary, station_totals=totals),
                                            T.DAILY_RIDE_SUMMARY_DDL, silver),
                "daily_station_performance": _gold(spark, "", store, "daily_station_performance",
                                                   partial(T.daily_station_performance, station_totals=totals),
                                                   T.DAILY_STATION_PERFORMANCE_DDL, silver)}
    finally:
        totals.unpersist()


def load_trips_run(spark: SparkSession, source_dir: str, run: RunContext, store: TableStore) -> DataFrame:
    """The whole trip job over the export; returns how many rows each written table holds."""
    tables = load_trip_layers(spark, export(spark, source_dir), run, store)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()])


def load_trips_csv(spark: SparkSession, csv_path: str, store: TableStore, run: RunContext = MANUAL_RUN) -> DataFrame:
    """The whole trip job from the monthly CSV export; returns bronze trips without run metadata."""
    return load_trip_layers(spark, read_trip_export(spark, csv_path), run, store)["trips_bronze"].drop("metadata")


def load_trips_checked(spark: SparkSession, rows: DataFrame, store: TableStore,
                       run: RunContext = MANUAL_RUN) -> tuple[DataFrame, dict[str, int]]:
    """Load export rows with the quality rules enforced.

    Every row gets the names of the rules it breaks and is written once, to the
    accepted or the quarantined part. Silver and both gold tables come from the
    accepted rows alone. Returns the quarantined rows with their reasons, and
    how many rows were accepted, quarantined and breaking each rule, counted
    while they were written.
    """
    path, counts = store.path("bronze", "trips_checked"), Observation("trip rules")
    judged = T.with_broken_rules(rows)
    report = [F.count_if(F.size("reasons") == 0).alias("accepted"), F.count_if(F.size("reasons") > 0).alias("quarantined")]
    report += [F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in T.TRIP_RULES]
    write_overwrite(judged.observe(counts, *report).withColumn("accepted", F.size("reasons") == 0), path,
                    Layout(column="accepted"))
    checked = spark.read.schema(f"{TRIPS_DDL}, reasons ARRAY<STRING>, accepted BOOLEAN").parquet(path)
    load_rides(spark, checked.where("accepted").drop("reasons", "accepted"), run, store)
    return checked.where("NOT accepted").drop("accepted"), counts.get


def load_trips_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export, and return the rows that its quality rules keep out."""
    return load_trips_checked(spark, trips_frame(spark, source_dir),
                              store_for(spark, source_dir, "load_trips_with_quarantine"))[0]


BY_EXPORT = Layout(column="export")


def merge_trip_export(spark: SparkSession, rows: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Add one export to the daily summaries, or put it in the place of what it held before.

    Of each export only its counts are kept: rides per day, station and
    duration in whole seconds. They add up to exact sums and percentiles over
    all exports, so no earlier export is read again. Publishes the daily station
    performance in the same way and returns the summary of all days.
    """
    path, ddl = store.path("silver", "trip_durations"), T.TRIP_DURATIONS_DDL + ", export STRING"
    counts = T.trip_durations(T.trips_silver(rows, MANUAL_RUN)).withColumn("export", F.lit(name))
    replace_partitions(counts, spark.createDataFrame([(name,)], "export STRING"), path, ddl, BY_EXPORT,
                       store.scratch("trip_durations_staging"))
    durations = read_table(spark, path, ddl, BY_EXPORT)
    for table, builder in (("daily_trip_summary", T.summary_of_durations),
                           ("daily_station_performance", T.station_performance_of_durations)):
        write_overwrite(builder(durations), store.path("gold", table))
    return spark.read.parquet(store.path("gold", "daily_trip_summary"))


def load_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_trips_run(spark, source_dir, MANUAL_RUN, store_for(spark, source_dir, "load_trips"))


def _analytic(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        checkpoint_dir(spark, store_for(spark, source_dir, fn.__name__))
        return fn(trips_frame(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


hourly_station_departures = _analytic(T.hourly_station_departures)
station_daily_net_flow = _analytic(T.station_daily_net_flow)
station_stock_needs = _analytic(T.station_stock_needs)
bikes_in_use = _analytic(T.bikes_in_use)
rider_type_daily_split = _analytic(T.rider_type_daily_split)
rideable_type_mix = _analytic(T.rideable_type_mix)
top_routes_daily = _analytic(T.top_routes_daily)
busiest_start_stations = _analytic(T.busiest_start_stations)
round_trips_by_station = _analytic(T.round_trips_by_station)
trip_distance_stats = _analytic(T.trip_distance_stats)
trip_duration_quantiles = _analytic(T.trip_duration_quantiles)
approx_distinct_routes = _analytic(T.approx_distinct_routes)
late_trip_rows = _analytic(T.late_trip_rows)
trip_expectations = _analytic(T.trip_expectations)
trips_deduplicated = _analytic(T.trips_deduplicated)
station_name_conflicts = _analytic(T.station_name_conflicts)
station_directory = _analytic(T.station_directory)
station_demand_forecast = _analytic(T.station_demand_forecast)
station_route_components = _analytic(T.station_route_components)
station_pagerank = _analytic(T.station_pagerank)
rider_type_classifier = _analytic(T.rider_type_classifier)
