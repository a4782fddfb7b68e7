"""Publish all racing and trip tables by name, one database per layer.

Each layer is built from the tables of the one before, read by name. Bronze is
partitioned by landing batch and gold by season, so queries that name either
read only those folders. Silver race facts are bucketed by race: joins between
them need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import stamp_load_time
from strata.jobs.loads import FACTS, run_concurrently
from strata.jobs.racing import feeds
from strata.jobs.trips import MANUAL_RUN, export
from strata.plans import racing as R
from strata.plans import trips as T
from strata.session import LAYERS, store_for
from strata.sinks.tables import layer_databases
from strata.sources.schemas import RACING_FEED_NAMES

RACE_BUCKETS = 64


def publish_table(df: DataFrame, database: str, name: str, path: str, partition: str | None = None,
                  bucket: str | None = None) -> None:
    """Create or replace the table ``database.name`` with its files under ``path``."""
    writer = df
    if partition:
        writer = df.hint("rebalance", partition)
    elif bucket:
        # One file per bucket instead of one per task and bucket.
        writer = df.repartition(RACE_BUCKETS, bucket)
    writer = writer.write.format("parquet").mode("overwrite").option("path", path)
    if partition:
        writer = writer.partitionBy(partition)
    elif bucket:
        writer = writer.bucketBy(RACE_BUCKETS, bucket).sortBy(bucket)
    writer.saveAsTable(f"`{database}`.`{name}`")


def publish_catalog_under(spark: SparkSession, source_dir: str, root: str, databases: dict[str, str]) -> DataFrame:
    """Publish 23 tables under ``root``, in the database that ``databases`` names for each layer.

    Existing databases are kept with any other tables in them. Running again
    replaces the 23 tables. Returns ``(layer, table, rows)``, counted by name.
    """
    layer_databases(spark, {databases[layer]: f"{root.rstrip('/')}/{layer}" for layer in LAYERS})
    published = []

    def publish(layer: str, name: str, df: DataFrame, **layout) -> None:
        publish_table(df, databases[layer], name, f"{root.rstrip('/')}/{layer}/{name}", **layout)
        published.append((layer, name))

    def table(layer: str, name: str) -> DataFrame:
        return spark.table(f"`{databases[layer]}`.`{name}`")

    raw = feeds(spark, source_dir)
    run_concurrently([lambda n=n: publish("bronze", n, stamp_load_time(raw[n]), partition="file_date")
                      for n in RACING_FEED_NAMES]
                     + [lambda: publish("bronze", "trips", T.trips_bronze(export(spark, source_dir), MANUAL_RUN))])
    layouts = {"races": {"partition": "race_year"}} | {name: {"bucket": "race_id"} for name in FACTS}
    run_concurrently([lambda n=n: publish("silver", n, R.SILVER_BUILDERS[n](table("bronze", n)), **layouts.get(n, {}))
                      for n in RACING_FEED_NAMES]
                     + [lambda: publish("silver", "trips", T.trips_silver(table("bronze", "trips"), MANUAL_RUN))])
    star = [table("silver", n) for n in ("results", "races", "circuits", "drivers", "constructors")]
    rides = table("silver", "trips")
    run_concurrently([
        lambda: publish("gold", "race_results", R.race_results(*star), partition="race_year"),
        lambda: publish("gold", "daily_ride_summary", T.daily_ride_summary(rides)),
        lambda: publish("gold", "daily_station_performance", T.daily_station_performance(rides))])
    results = table("gold", "race_results")
    run_concurrently([
        lambda: publish("gold", "driver_standings", R.driver_standings(results), partition="race_year"),
        lambda: publish("gold", "constructor_standings", R.constructor_standings(results), partition="race_year")])
    return reduce(DataFrame.unionByName, [
        table(layer, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table"), "rows") for layer, name in sorted(published)])


def publish_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all tables in the databases ``bronze``, ``silver`` and ``gold``."""
    return publish_catalog_under(spark, source_dir, store_for(spark, source_dir, "catalog").root,
                                 {layer: layer for layer in LAYERS})
