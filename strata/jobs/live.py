"""Driver standings that follow the results feed: one stream from landed files to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.racing import BY_RACE, BY_SEASON, DIMENSION_IDS
from strata.plans import racing as R
from strata.session import TableStore
from strata.sinks.tables import Layout, overwrite_partitions, read_table, replace_partitions, table_exists, upsert_by_key
from strata.streaming.ingest import process_batches

BY_BATCH = Layout(column="stream_batch")


def follow_results(results: DataFrame, dimensions: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Process the result files that have landed since the last call; returns gold driver standings.

    ``results`` is a stream of raw results, ``dimensions`` the raw races,
    circuits, drivers and constructors. Each micro-batch is appended to bronze
    as a partition of its own, merged into silver (per race and driver the
    highest result id counts, in whatever order files land), and then the
    seasons of its races are published anew. A repeated micro-batch rewrites
    the same partition, changes nothing in silver and publishes the same
    seasons, so a stop anywhere is made good by the next call.
    """
    spark = results.sparkSession
    silver_path, gold_path = store.path("silver", "results"), store.path("gold", "driver_standings")
    silver = {name: R.SILVER_BUILDERS[name](dimensions[name]) for name in DIMENSION_IDS}

    def stored() -> DataFrame:
        return read_table(spark, silver_path, R.SILVER_DDL["results"], BY_RACE)

    def step(rows: DataFrame, batch_id: int) -> None:
        bronze = store.path("bronze", "results")
        overwrite_partitions(rows.withColumn("stream_batch", F.lit(batch_id)), bronze, BY_BATCH)
        # From here on the batch is read from bronze, not from the landed files again.
        rows = spark.read.schema(f"{rows.schema.toDDL()}, stream_batch INT").parquet(bronze).where(
            F.col("stream_batch") == batch_id).drop("stream_batch")
        new = R.results_silver(rows)
        if table_exists(spark, silver_path):
            held = stored().select(F.col("race_id").alias("r"), F.col("driver_id").alias("d"), F.col("result_id").alias("i"))
            new = new.join(held, F.col("race_id").eqNullSafe(F.col("r")) & F.col("driver_id").eqNullSafe(F.col("d"))
                           & (F.col("i") >= F.col("result_id")), "left_anti")
        upsert_by_key(spark, new, silver_path, R.SILVER_DDL["results"], ["race_id", "driver_id"], BY_RACE,
                      store.scratch("results_staging"))
        races = rows.select(F.col("raceId").alias("race_id")).distinct()
        seasons = silver["races"].join(races, "race_id", "left_semi").select("race_year").distinct()
        season_races = silver["races"].join(seasons, "race_year", "left_semi")
        own = stored().join(season_races.select("race_id"), "race_id", "left_semi")
        report = R.race_results(own, season_races, silver["circuits"], silver["drivers"], silver["constructors"])
        replace_partitions(R.driver_standings(report), seasons, gold_path, R.DRIVER_STANDINGS_DDL, BY_SEASON,
                           store.scratch("standings_staging"))

    process_batches(results, step, store.scratch("results_progress"), "driver standings")
    return read_table(spark, gold_path, R.DRIVER_STANDINGS_DDL, BY_SEASON)
