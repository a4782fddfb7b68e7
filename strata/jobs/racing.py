"""Runnable racing jobs over an archive folder of raw feed tables.

Each public function takes ``(spark, source_dir)``: ``source_dir`` holds
one Parquet table per feed (``<feed>.parquet``, all batches, with
``file_date``). Jobs that publish a table write it to the store chosen by
:func:`strata.session.store_for` and return it as read back from there;
analytics return their result without writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iteration import Rounds
from strata.operators.quality import check_expectations, check_references
from strata.operators.quality import feed_row_counts as count_feed_rows
from strata.operators.relational import filter_in_values
from strata.plans import racing as R
from strata.session import TableStore, checkpoint_dir, store_for
from strata.sinks.tables import (
    Layout,
    discard_staged,
    overwrite_partitions,
    read_parquet,
    read_table,
    replace_changed_groups,
    replace_partitions,
    sql_over_table,
    upsert_by_key,
    write_overwrite,
    write_parquet,
)
from strata.sinks.tables import layer_databases as create_layer_databases
from strata.sources.archive import ARCHIVE_SCHEMAS, raw_table
from strata.sources.schemas import RACING_FEED_NAMES

BY_SEASON = Layout(column="race_year")
BY_RACE = Layout(bucket_of="race_id", buckets=64)
RAW_BY_RACE = Layout(bucket_of="raceId", buckets=64)

# How each silver table is laid out in folders.
SILVER_LAYOUTS = {
    "circuits": Layout(),
    "races": BY_SEASON,
    "constructors": Layout(),
    "drivers": Layout(),
    "results": BY_RACE,
    "pit_stops": BY_RACE,
    "lap_times": BY_RACE,
    "qualifying": BY_RACE,
}


def feeds(spark: SparkSession, source_dir: str, upto: str | None = None) -> dict[str, DataFrame]:
    """All eight racing feeds, optionally only batches up to ``upto`` (as text)."""
    out = {}
    for name in RACING_FEED_NAMES:
        df = raw_table(spark, source_dir, name)
        if upto is not None:
            df = df.where(F.col("file_date") <= F.lit(upto))
        out[name] = df
    return out


def silver_frames(feed_frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: R.SILVER_BUILDERS[name](df) for name, df in feed_frames.items()}


def race_results_frame(silver: dict[str, DataFrame], file_date: str | None = None,
                       raw_results: DataFrame | None = None) -> DataFrame:
    """Race results over silver tables; with ``file_date``, only that batch's results.

    Given the raw results too, the batch's (race, driver) pairs are found
    first with the batch filter pushed into the scan, and only rows of those
    pairs go through the dedupe, instead of deduplicating the whole table to
    keep a small batch.
    """
    results = silver["results"]
    if file_date is not None:
        if raw_results is not None:
            batch_pairs = (raw_results.where(F.col("file_date") == F.lit(file_date))
                           .select("raceId", "driverId").distinct())
            results = R.results_silver(raw_results.join(batch_pairs, ["raceId", "driverId"], "left_semi"))
        results = results.where(F.col("file_date") == F.lit(file_date))
    return R.race_results(results, silver["races"], silver["circuits"], silver["drivers"],
                          silver["constructors"], keep_file_date=file_date is not None)


def latest_results_batch(spark: SparkSession, source_dir: str) -> str | None:
    """The most recent batch in which results arrived (one value to the driver)."""
    row = raw_table(spark, source_dir, "results").agg(F.max("file_date")).first()
    return row[0]


def _publish(df: DataFrame, store: TableStore, layer: str, table: str, ddl: str,
             layout: Layout) -> DataFrame:
    path = store.path(layer, table)
    write_overwrite(df, path, layout)
    return read_table(df.sparkSession, path, ddl, layout)


# --- silver ------------------------------------------------------------------

def _silver_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = store_for(spark, source_dir, f"{name}_silver")
        df = R.SILVER_BUILDERS[name](raw_table(spark, source_dir, name))
        return _publish(df, store, "silver", name, R.SILVER_DDL[name], SILVER_LAYOUTS[name])
    job.__name__ = f"{name}_silver"
    job.__doc__ = f"Conform the {name} feed over all batches and replace silver {name}."
    return job


circuits_silver = _silver_job("circuits")
races_silver = _silver_job("races")
constructors_silver = _silver_job("constructors")
drivers_silver = _silver_job("drivers")
results_silver = _silver_job("results")
pit_stops_silver = _silver_job("pit_stops")
lap_times_silver = _silver_job("lap_times")
qualifying_silver = _silver_job("qualifying")


# --- gold --------------------------------------------------------------------

def race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold race results, laid out by season."""
    store = store_for(spark, source_dir, "race_results")
    rr = race_results_frame(silver_frames(feeds(spark, source_dir)))
    return _publish(rr, store, "gold", "race_results", R.RACE_RESULTS_DDL, BY_SEASON)


def driver_standings(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish gold driver standings, laid out by season."""
    store = store or store_for(spark, source_dir, "driver_standings")
    rr = race_results_frame(silver_frames(feeds(spark, source_dir)))
    return _publish(R.driver_standings(rr), store, "gold", "driver_standings",
                    R.DRIVER_STANDINGS_DDL, BY_SEASON)


def constructor_standings(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish gold constructor standings, laid out by season."""
    store = store or store_for(spark, source_dir, "constructor_standings")
    rr = race_results_frame(silver_frames(feeds(spark, source_dir)))
    return _publish(R.constructor_standings(rr), store, "gold", "constructor_standings",
                    R.CONSTRUCTOR_STANDINGS_DDL, BY_SEASON)


def race_results_for_batch_of(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    """Publish the races of one batch in gold race results; returns the batch's own rows.

    Every row of those races is recomputed from all batches, so a batch that
    amends one driver leaves the others in place, and other races stay as
    they are. The table is laid out by race bucket, so only the folders of
    the batch's races are rewritten.
    """
    store = store_for(spark, source_dir, "race_results_for_batch")
    frames = feeds(spark, source_dir)
    races = frames["results"].where(F.col("file_date") == F.lit(file_date)).select("raceId").distinct()
    silver = silver_frames(frames | {"results": frames["results"].join(races, "raceId", "left_semi")})
    rows = R.race_results(silver["results"], silver["races"], silver["circuits"], silver["drivers"],
                          silver["constructors"], keep_file_date=True)
    path = store.path("gold", "race_results")
    upsert_by_key(spark, rows, path, R.RACE_RESULTS_BATCH_DDL, ["race_id"],
                  BY_RACE, store.scratch("race_results_staging"))
    return (read_table(spark, path, R.RACE_RESULTS_BATCH_DDL, BY_RACE)
            .where(F.col("file_date") == F.lit(file_date)))


def race_results_for_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`race_results_for_batch_of` for the latest batch that carried results."""
    return race_results_for_batch_of(spark, source_dir, latest_results_batch(spark, source_dir))


def _refresh(spark: SparkSession, source_dir: str, file_date: str, entity: str,
             upto: str | None = None, table: str | None = None) -> DataFrame:
    store = store_for(spark, source_dir, f"refresh_{entity}_standings")
    frames = feeds(spark, source_dir, upto)
    silver = silver_frames(frames)
    touched = R.touched_seasons(race_results_frame(silver, file_date=file_date,
                                                   raw_results=frames["results"]))
    scoped = _season_race_results(frames["results"], silver, touched)
    if entity == "driver":
        standings, ddl = R.driver_standings(scoped), R.DRIVER_STANDINGS_DDL
    else:
        standings, ddl = R.constructor_standings(scoped), R.CONSTRUCTOR_STANDINGS_DDL
    path = store.path("gold", table or f"{entity}_standings")
    overwrite_partitions(standings, path, BY_SEASON)
    return read_table(spark, path, ddl, BY_SEASON).join(touched, "race_year", "left_semi")


def _season_race_results(results: DataFrame, silver: dict[str, DataFrame], seasons: DataFrame) -> DataFrame:
    """Race results of the given seasons; only those seasons' results are deduplicated and joined."""
    season_races = silver["races"].join(seasons, "race_year", "left_semi").select(F.col("race_id").alias("raceId"))
    scoped = dict(silver, results=R.results_silver(results.join(season_races, "raceId", "left_semi")))
    return race_results_frame(scoped).join(seasons, "race_year", "left_semi")


def refresh_driver_standings_of(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    """Recompute driver standings for the seasons one batch touched and replace just those."""
    return _refresh(spark, source_dir, file_date, "driver")


def refresh_constructor_standings_of(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    """Recompute constructor standings for the seasons one batch touched and replace just those."""
    return _refresh(spark, source_dir, file_date, "constructor")


def refresh_driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_driver_standings_of(spark, source_dir, latest_results_batch(spark, source_dir))


def refresh_constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_constructor_standings_of(spark, source_dir, latest_results_batch(spark, source_dir))


DIMENSION_IDS = {"circuits": "circuit_id", "races": "race_id",
                 "constructors": "constructor_id", "drivers": "driver_id"}


def changed_ids(before: DataFrame, after: DataFrame, id_column: str) -> DataFrame:
    """Ids whose rows differ between two states of a silver dimension, load times apart."""
    sides = (after.drop("ingestion_date").withColumn("side", F.lit(1))
             .unionByName(before.drop("ingestion_date").withColumn("side", F.lit(-1))))
    rest = sides.groupBy(*[c for c in sides.columns if c != "side"]).agg(F.sum("side").alias("side"))
    return rest.where("side != 0").select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct()


def affected_races(before: dict[str, DataFrame], after: dict[str, DataFrame], results: DataFrame,
                   touched: DataFrame) -> DataFrame:
    """Races whose reporting rows may differ between two states of the silver dimensions.

    Those in ``touched`` (by their own results), those that are new or changed,
    and those whose circuit, or a driver or team in their ``results`` (raw
    rows), is. A dimension that is the same frame in both states is not
    compared. Returns distinct ``race_id``.
    """
    found = [touched.select("race_id")]
    for name, column in DIMENSION_IDS.items():
        if before[name] is after[name]:
            continue
        ids = changed_ids(before[name], after[name], column)
        if name == "races":
            found.append(ids.select(F.col("id").alias("race_id")))
        elif name == "circuits":
            found.append(after["races"].join(ids, F.col(column) == F.col("id"), "left_semi").select("race_id"))
        else:
            entry = "driverId" if name == "drivers" else "constructorId"
            found.append(results.join(ids, F.col(entry) == F.col("id"), "left_semi")
                         .select(F.col("raceId").alias("race_id")))
    return reduce(DataFrame.unionByName, found).distinct()


def seasons_of(races: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Seasons that these races belong to or, before a change, belonged to."""
    both = before.select("race_id", "race_year").unionByName(after.select("race_id", "race_year"))
    return both.join(races, "race_id", "left_semi").select("race_year").where("race_year IS NOT NULL").distinct()


def merge_results(batch: DataFrame, path: str, staging_path: str) -> None:
    """Keep the stored raw results, one per race and driver, current with a batch's rows."""
    spark, ddl = batch.sparkSession, ARCHIVE_SCHEMAS["results"]
    stored, races = read_table(spark, path, ddl, RAW_BY_RACE), batch.select(F.col("raceId").alias("id")).distinct()
    earlier = stored.join(races, F.col("raceId").eqNullSafe(F.col("id")), "left_semi")
    upsert_by_key(spark, R.dedupe_results(earlier.unionByName(batch)), path, ddl, ["raceId"], RAW_BY_RACE, staging_path)


def merge_dimensions(batch: dict[str, DataFrame], stored: dict[str, DataFrame], rounds: Rounds) -> dict[str, DataFrame]:
    """Stored silver dimensions with a batch's rows in place of theirs; those it leaves as they are stay the same frame."""
    differing = [batch[name].drop("ingestion_date").subtract(stored[name].drop("ingestion_date"))
                 .select(F.lit(name).alias("name")) for name in DIMENSION_IDS]
    names = [r.name for r in reduce(DataFrame.unionByName, differing).distinct().collect()]
    return stored | {name: rounds.materialise(
        stored[name].join(batch[name], DIMENSION_IDS[name], "left_anti").unionByName(batch[name])
        .where(F.col(DIMENSION_IDS[name]).isNotNull())) for name in names}


def _batch_states(spark: SparkSession, source_dir: str, store: TableStore):
    """Per batch, oldest first: results so far, silver dimensions before and after it, and the races it affects.

    Each step reads only the batch's own raw rows. What earlier batches left,
    one result per race and driver and one row per dimension id, is stored and
    merged with them. The first batch affects every race, given as None. The
    affected races are written, as later steps read them several times.
    """
    path, staging, rounds = store.path("silver", "results_so_far"), store.scratch("results_so_far"), Rounds(spark, "batches")
    after = None
    for row in discover_batches(spark, source_dir).select("file_date").collect():
        own = {name: raw_table(spark, source_dir, name).where(F.col("file_date") == row.file_date)
               for name in ("results", *DIMENSION_IDS)}
        batch, before, races = {name: R.SILVER_BUILDERS[name](own[name]) for name in DIMENSION_IDS}, after, None
        if before is None:
            discard_staged(spark, staging)
            write_overwrite(R.dedupe_results(own["results"]), path, RAW_BY_RACE)
            after = {name: rounds.materialise(df) for name, df in batch.items()}
        else:
            after = merge_dimensions(batch, before, rounds)
            if not own["results"].isEmpty():
                merge_results(own["results"], path, staging)
        results = read_table(spark, path, ARCHIVE_SCHEMAS["results"], RAW_BY_RACE)
        if before is not None:
            races = rounds.materialise(affected_races(
                before, after, results, own["results"].select(F.col("raceId").alias("race_id"))))
        yield results, before, after, races


def incremental_standings_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build season-partitioned driver standings batch by batch, oldest first.

    Each step recomputes the seasons that the batch affects, from stored rows
    and the batch's own, and replaces only those; the first step creates the
    table. A race that moves to another season affects both, and a season left
    without rows disappears. So after each batch the table equals a full
    recompute.
    """
    store = store_for(spark, source_dir, "incremental_standings_refresh")
    checkpoint_dir(spark, store)
    path = store.path("gold", "driver_standings_incremental")
    for results, before, silver, races in _batch_states(spark, source_dir, store):
        if races is None:
            rows = race_results_frame(silver | {"results": R.results_silver(results)})
            write_overwrite(R.driver_standings(rows), path, BY_SEASON)
        elif not races.isEmpty():
            seasons = Rounds(spark, "seasons").materialise(seasons_of(races, before["races"], silver["races"]))
            replace_partitions(R.driver_standings(_season_race_results(results, silver, seasons)), seasons, path,
                               R.DRIVER_STANDINGS_DDL, BY_SEASON, store.scratch("standings_staging"))
    return read_table(spark, path, R.DRIVER_STANDINGS_DDL, BY_SEASON)


def incremental_race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish race results batch by batch into one gold table, oldest first.

    A batch changes the races that it brings results for, and earlier ones
    whose race, circuit, driver or team row is new or different in it. Of
    those, each race whose rows really differ is replaced whole; all others
    keep their stored rows, load time included. After each batch the table
    equals a full recompute.
    """
    store = store_for(spark, source_dir, "incremental_race_results")
    checkpoint_dir(spark, store)
    path = store.path("gold", "race_results")

    def report(results: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
        return R.race_results(R.results_silver(results), silver["races"], silver["circuits"], silver["drivers"],
                              silver["constructors"], keep_file_date=True)

    for results, _, silver, races in _batch_states(spark, source_dir, store):
        if races is None:
            write_overwrite(report(results, silver), path, BY_RACE)
        elif not races.isEmpty():
            own = results.join(races.withColumnRenamed("race_id", "raceId"), "raceId", "left_semi")
            replace_changed_groups(report(own, silver), races, path, R.RACE_RESULTS_BATCH_DDL, BY_RACE,
                                   store.scratch("race_results_staging"), apart_from=["created_date"])
    return read_table(spark, path, R.RACE_RESULTS_BATCH_DDL, BY_RACE)


def season_driver_standings_of(published: DataFrame, season: int) -> DataFrame:
    """Read one season of the published driver standings, the season bound as a parameter."""
    return sql_over_table(published, "gold_driver_standings", season)


def season_driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings of the latest season with results."""
    published = driver_standings(spark, source_dir, store_for(spark, source_dir, "season_driver_standings"))
    season = published.agg(F.max("race_year")).first()[0]
    return season_driver_standings_of(published, season if season is not None else 0)


def standings_for_seasons_of(spark: SparkSession, source_dir: str, seasons: list) -> DataFrame:
    """Published constructor standings of the listed seasons (repeats and NULLs allowed)."""
    published = constructor_standings(spark, source_dir, store_for(spark, source_dir, "standings_for_seasons"))
    return filter_in_values(published, "race_year", seasons)


def standings_for_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constructor standings of the seasons whose races arrived in the latest results batch."""
    batch = latest_results_batch(spark, source_dir)
    years = [r[0] for r in batch_seasons_of(spark, source_dir, batch).collect()]
    return standings_for_seasons_of(spark, source_dir, years + years[:1] + [None])


def batch_seasons_of(spark: SparkSession, source_dir: str, file_date: str) -> DataFrame:
    return R.batch_seasons(raw_table(spark, source_dir, "results"),
                           raw_table(spark, source_dir, "races"), file_date)


def batch_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_seasons_of(spark, source_dir, latest_results_batch(spark, source_dir))


def upsert_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every results batch, oldest first, into silver results on (race_id, driver_id).

    Within a batch the highest result id wins; across batches the later
    batch replaces. Only the race folders a batch touches are rewritten.
    """
    store = store_for(spark, source_dir, "upsert_results")
    ddl = R.SILVER_DDL["results"].replace(", ingestion_date TIMESTAMP", "")
    path = store.path("silver", "results_merged")
    results = raw_table(spark, source_dir, "results")
    batches = [r[0] for r in results.select("file_date").distinct().orderBy("file_date").collect()]
    for i, file_date in enumerate(batches):
        batch = R.rename_results(R.dedupe_results(results.where(F.col("file_date") == file_date)))
        if i == 0:
            # A full run starts from an empty table.
            discard_staged(spark, store.scratch("results_merge_staging"))
            write_overwrite(batch, path, BY_RACE)
            continue
        upsert_by_key(spark, batch, path, ddl, ["race_id", "driver_id"], BY_RACE,
                      store.scratch("results_merge_staging"))
    return read_table(spark, path, ddl, BY_RACE)


# --- analytics ---------------------------------------------------------------

def _rr(spark, source_dir, *names):
    return [raw_table(spark, source_dir, n) for n in names]


def grid_to_finish_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.grid_to_finish_gains(*_rr(spark, source_dir, "results"))


def lap_position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.lap_position_changes(*_rr(spark, source_dir, "lap_times"))


def fastest_laps_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fastest_laps_per_race(*_rr(spark, source_dir, "lap_times"))


def circuit_lap_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.circuit_lap_records(*_rr(spark, source_dir, "lap_times", "races"))


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.pit_stop_summary(*_rr(spark, source_dir, "pit_stops"))


def qualifying_gap_to_pole(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.qualifying_gap_to_pole(*_rr(spark, source_dir, "qualifying"))


def cumulative_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cumulative_season_points(*_rr(spark, source_dir, "results", "races"))


def championship_leader_by_round(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.championship_leader_by_round(*_rr(spark, source_dir, "results", "races"))


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.teammate_head_to_head(*_rr(spark, source_dir, "results", "races"))


def win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.win_streaks(*_rr(spark, source_dir, "results", "races"))


def driver_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.driver_career_summary(*_rr(spark, source_dir, "results", "races"))


def driver_age_at_first_win(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.driver_age_at_first_win(*_rr(spark, source_dir, "results", "races", "drivers"))


def constructor_points_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.constructor_points_share(*_rr(spark, source_dir, "results", "races"))


def finishing_rate_by_constructor(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.finishing_rate_by_constructor(*_rr(spark, source_dir, "results", "races"))


def race_time_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.race_time_consistency(*_rr(spark, source_dir, "results", "lap_times"))


def lap_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.lap_time_quantiles(*_rr(spark, source_dir, "lap_times"))


def season_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.season_calendar(*_rr(spark, source_dir, "races"))


def pit_stop_duration_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.pit_stop_duration_check(*_rr(spark, source_dir, "pit_stops"))


def duplicate_result_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.duplicate_result_keys(*_rr(spark, source_dir, "results"))


# --- checks ------------------------------------------------------------------

def racing_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = feeds(spark, source_dir)
    return check_expectations(frames, R.racing_expectation_specs())


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_references(feeds(spark, source_dir), R.RELATIONSHIPS)


def feed_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = feeds(spark, source_dir)
    frames["trips"] = raw_table(spark, source_dir, "trips")
    return count_feed_rows(frames)


def discover_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches present in any racing feed, oldest first, with how many feeds each holds."""
    parts = [raw_table(spark, source_dir, n).select("file_date").distinct()
             .withColumn("feed", F.lit(n)) for n in RACING_FEED_NAMES]
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    dated = seen.where(F.substring("file_date", 1, 1).rlike("^[0-9]$"))
    return (dated.groupBy("file_date").agg(F.countDistinct("feed").cast("int").alias("feeds"))
            .orderBy("file_date"))


# --- storage -----------------------------------------------------------------

def layer_parquet_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write every silver table and the three gold tables as plain Parquet folders under ``root``.

    Each gold table is built from the folders written before it, read back by
    path alone with their declared schemas. The driver standings come back as
    the result. Without ``root`` the folders go to the job's own store.
    """
    root = (root or store_for(spark, source_dir, "layer_parquet_export").layer_path("export")).rstrip("/")

    def export(name: str, df: DataFrame, ddl: str, layout: Layout) -> DataFrame:
        write_parquet(df, f"{root}/{name}", layout)
        return read_parquet(spark, f"{root}/{name}", ddl, layout)

    silver = {name: export(f"silver_{name}", df, R.SILVER_DDL[name], SILVER_LAYOUTS[name])
              for name, df in silver_frames(feeds(spark, source_dir)).items()}
    results = export("gold_race_results", race_results_frame(silver), R.RACE_RESULTS_DDL, BY_SEASON)
    export("gold_constructor_standings", R.constructor_standings(results), R.CONSTRUCTOR_STANDINGS_DDL, BY_SEASON)
    return export("gold_driver_standings", R.driver_standings(results), R.DRIVER_STANDINGS_DDL, BY_SEASON)


def layer_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the bronze, silver and gold databases at the store's layer folders."""
    store = store_for(spark, source_dir, "layer_databases")
    return create_layer_databases(spark, {layer: store.layer_path(layer)
                                          for layer in ("bronze", "silver", "gold")})


def teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark, store_for(spark, source_dir, "teammate_components"))
    return R.teammate_components(*_rr(spark, source_dir, "results"))


def driver_elo_ratings_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark, store_for(spark, source_dir, "driver_elo_ratings_by_season"))
    return R.driver_elo_ratings_by_season(*_rr(spark, source_dir, "results", "races"))


def driver_and_car_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark, store_for(spark, source_dir, "driver_and_car_ratings"))
    return R.driver_and_car_ratings(*_rr(spark, source_dir, "results", "races"))


def standings_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.standings_history(*_rr(spark, source_dir, "results", "races"))


def retirements_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.retirements_by_cause(*_rr(spark, source_dir, "results", "races", "status"))


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.snapshot_changes(feeds(spark, source_dir))


def stint_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.stint_pace(*_rr(spark, source_dir, "lap_times", "pit_stops"))


def race_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.race_trace(*_rr(spark, source_dir, "lap_times"))


def driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.driver_history(*_rr(spark, source_dir, "drivers"))


def podium_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.podium_classifier(*_rr(spark, source_dir, "results", "qualifying", "races"))


def driver_elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    checkpoint_dir(spark, store_for(spark, source_dir, "driver_elo_ratings"))
    return R.driver_elo_ratings(*_rr(spark, source_dir, "results", "races"))
