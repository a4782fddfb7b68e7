"""Motor-racing datasets: conformed (silver) tables, reporting (gold) tables
and season analytics.

Inputs are feed frames as archived or loaded to bronze: every batch, each
row carrying its ``file_date``. Dimension feeds are full snapshots per
batch, so their silver tables keep each id's row from the latest batch.
Fact feeds are deltas; results can be amended later under higher
``resultId`` values, so silver results keep the highest id per race and
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    combine_date_time,
    duration_text_ms,
    flatten_name,
    is_valid_hms,
    lap_time_ms,
)
from strata.functions.lineage import stamp_load_time
from strata.operators.learning import cross_fitted_probability
from strata.operators.graph import component_sizes, connected_components
from strata.operators.relational import (
    join_star,
    latest_per_key,
    leaderboard,
    rank_by_score,
)

# --- declared output schemas -------------------------------------------------

SILVER_DDL = {
    "circuits": ("circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
                 "country STRING, latitude DOUBLE, longitude DOUBLE, altitude INT, "
                 "ingestion_date TIMESTAMP"),
    "races": ("race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
              "race_timestamp TIMESTAMP, ingestion_date TIMESTAMP"),
    "constructors": ("constructor_id BIGINT, constructor_ref STRING, name STRING, "
                     "nationality STRING, ingestion_date TIMESTAMP"),
    "drivers": ("driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
                "dob DATE, nationality STRING, ingestion_date TIMESTAMP"),
    "results": ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                "number INT, grid INT, position INT, position_text STRING, position_order INT, "
                "points FLOAT, laps INT, time STRING, milliseconds INT, fastest_lap INT, "
                "rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, file_date STRING, "
                "ingestion_date TIMESTAMP"),
    "pit_stops": ("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, "
                  "duration STRING, milliseconds INT, file_date STRING, ingestion_date TIMESTAMP"),
    "lap_times": ("race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
                  "milliseconds INT, file_date STRING, ingestion_date TIMESTAMP"),
    "qualifying": ("qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                   "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING, "
                   "ingestion_date TIMESTAMP"),
}

RACE_RESULTS_DDL = (
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, "
    "team STRING, grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, "
    "created_date TIMESTAMP"
)
RACE_RESULTS_BATCH_DDL = RACE_RESULTS_DDL.replace(
    "created_date TIMESTAMP", "file_date STRING, created_date TIMESTAMP")
DRIVER_STANDINGS_DDL = ("race_year INT, driver_name STRING, driver_nationality STRING, "
                        "total_points DOUBLE, wins BIGINT, rank INT")
CONSTRUCTOR_STANDINGS_DDL = "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"

RESULT_RENAMES = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}


def _names(ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_ddl(ddl)]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


# --- silver ------------------------------------------------------------------

def latest_snapshot(df: DataFrame, id_column: str) -> DataFrame:
    """Each id's row from the greatest ``file_date`` it appears in (NULL ids form one id)."""
    return latest_per_key(df, [id_column], "file_date")


def circuits_silver(circuits: DataFrame) -> DataFrame:
    latest = latest_snapshot(circuits, "circuitId")
    return stamp_load_time(latest.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    ))


def races_silver(races: DataFrame) -> DataFrame:
    latest = latest_snapshot(races, "raceId")
    return stamp_load_time(latest.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        combine_date_time("date", "time").alias("race_timestamp"),
    ))


def constructors_silver(constructors: DataFrame) -> DataFrame:
    latest = latest_snapshot(constructors, "constructorId")
    return stamp_load_time(latest.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
    ))


def drivers_silver(drivers: DataFrame) -> DataFrame:
    latest = latest_snapshot(drivers, "driverId")
    return stamp_load_time(latest.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        flatten_name("name").alias("name"),
        "dob", "nationality",
    ))


def dedupe_results(results: DataFrame) -> DataFrame:
    """One raw result per (raceId, driverId): the highest ``resultId``."""
    return latest_per_key(results, ["raceId", "driverId"], "resultId")


def rename_results(results: DataFrame) -> DataFrame:
    """Raw result columns under their silver names, ``statusId`` dropped."""
    cols = _names(SILVER_DDL["results"])[:-1]
    return results.withColumnsRenamed(RESULT_RENAMES).select(*cols)


def results_silver(results: DataFrame) -> DataFrame:
    return stamp_load_time(rename_results(dedupe_results(results)))


def pit_stops_silver(pit_stops: DataFrame) -> DataFrame:
    renamed = pit_stops.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
    return stamp_load_time(renamed.select(*_names(SILVER_DDL["pit_stops"])[:-1]))


def lap_times_silver(lap_times: DataFrame) -> DataFrame:
    renamed = lap_times.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
    return stamp_load_time(renamed.select(*_names(SILVER_DDL["lap_times"])[:-1]))


def qualifying_silver(qualifying: DataFrame) -> DataFrame:
    renamed = qualifying.withColumnsRenamed({
        "qualifyId": "qualify_id", "raceId": "race_id",
        "driverId": "driver_id", "constructorId": "constructor_id",
    })
    return stamp_load_time(renamed.select(*_names(SILVER_DDL["qualifying"])[:-1]))


SILVER_BUILDERS = {
    "circuits": circuits_silver,
    "races": races_silver,
    "constructors": constructors_silver,
    "drivers": drivers_silver,
    "results": results_silver,
    "pit_stops": pit_stops_silver,
    "lap_times": lap_times_silver,
    "qualifying": qualifying_silver,
}


# --- gold --------------------------------------------------------------------

def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame, keep_file_date: bool = False) -> DataFrame:
    """One reporting row per silver result with its race, circuit, driver and team.

    Results whose race, circuit, driver or constructor is missing are
    dropped (inner joins; NULL ids never match). The fact is joined first
    and each dimension contributes only the columns the report needs.
    """
    fact_cols = ["race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                 F.col("time").alias("race_time"), "points", "position"]
    if keep_file_date:
        fact_cols.append("file_date")
    fact = results.select(*fact_cols)
    joined = join_star(fact, [
        (races, "race_id", "race_id",
         {"race_year": "race_year", "name": "race_name", "race_timestamp": "race_date",
          "circuit_id": "circuit_id"}),
        (circuits, "circuit_id", "circuit_id", {"location": "circuit_location"}),
        (drivers, "driver_id", "driver_id",
         {"name": "driver_name", "number": "driver_number", "nationality": "driver_nationality"}),
        (constructors, "constructor_id", "constructor_id", {"name": "team"}),
    ])
    ddl = RACE_RESULTS_BATCH_DDL if keep_file_date else RACE_RESULTS_DDL
    out = stamp_load_time(joined, "created_date")
    return out.select(*_names(ddl))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Season driver table, grouped by display name and nationality."""
    board = leaderboard(race_results_df, ["race_year", "driver_name", "driver_nationality"],
                        "points", "position")
    return board.select(*_names(DRIVER_STANDINGS_DDL))


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Season constructor table, grouped by team name."""
    board = leaderboard(race_results_df, ["race_year", "team"], "points", "position")
    return board.select(*_names(CONSTRUCTOR_STANDINGS_DDL))


def touched_seasons(batch_race_results: DataFrame) -> DataFrame:
    """Distinct seasons present in a batch's race results."""
    return batch_race_results.select("race_year").distinct()


# --- analytics over silver results --------------------------------------------

def latest_races(races: DataFrame) -> DataFrame:
    """Latest snapshot of each race with the columns analytics need."""
    latest = latest_snapshot(races, "raceId")
    return latest.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        F.col("date").alias("race_date"),
    )


def results_with_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """Silver results joined to the latest race snapshot; results without a race drop out."""
    silver = rename_results(dedupe_results(results))
    return silver.join(latest_races(races), "race_id", "inner")


def grid_to_finish_gains(results: DataFrame) -> DataFrame:
    silver = rename_results(dedupe_results(results))
    gained = F.when(F.col("position").isNotNull() & (F.col("grid") > 0),
                    F.col("grid") - F.col("position"))
    return silver.select("race_id", "driver_id", "grid", "position",
                         gained.cast("int").alias("places_gained"))


def cumulative_season_points(results: DataFrame, races: DataFrame) -> DataFrame:
    rr = results_with_races(results, races)
    w = (Window.partitionBy("race_year", "driver_id").orderBy("round", "race_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    return rr.select("race_year", "round", "race_id", "driver_id", "points",
                     F.sum(pts).over(w).alias("cumulative_points"))


def championship_leader_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """Leaders of the drivers' table after each (season, round).

    A driver's total after round R is their points over the season's
    rounds up to R. Points are never negative, so each driver's total only
    grows, and the leading total after R is the running maximum of all
    drivers' totals recorded up to R. A driver leads at every round from
    the one their total was set in until their next scoring round, for as
    long as that total equals the leading total. That is an equi-join on
    (season, total) plus a round range, so no driver-by-round grid is built.
    """
    rr = results_with_races(results, races)
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    per_round = rr.groupBy("race_year", "round", "driver_id").agg(F.sum(pts).alias("p"))
    wd = Window.partitionBy("race_year", "driver_id").orderBy("round")
    events = per_round.select(
        "race_year", "driver_id", F.col("round").alias("from_round"),
        F.sum("p").over(wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"),
        F.lead("round").over(wd).alias("next_round"),
    )
    best = events.groupBy("race_year", F.col("from_round").alias("round")).agg(F.max("total").alias("m"))
    rounds = rr.select("race_year", "round").distinct()
    ws = (Window.partitionBy("race_year").orderBy("round")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    leading = (rounds.join(best, ["race_year", "round"], "left")
               .select(F.col("race_year").alias("l_year"), F.col("round").alias("l_round"),
                       F.max("m").over(ws).alias("leading_total")))
    hit = events.join(
        leading,
        (F.col("race_year") == F.col("l_year")) & (F.col("total") == F.col("leading_total"))
        & (F.col("l_round") >= F.col("from_round"))
        & (F.col("next_round").isNull() | (F.col("l_round") < F.col("next_round"))),
        "inner",
    )
    return hit.select(F.col("l_year").alias("race_year"), F.col("l_round").alias("round"),
                      "driver_id", F.col("total").alias("points"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    rr = results_with_races(results, races).where(F.col("constructor_id").isNotNull())
    cols = ["race_id", "race_year", "constructor_id", "driver_id", "position_order"]
    a = rr.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = rr.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = a.join(b, (a.a_race_id == b.b_race_id) & (a.a_constructor_id == b.b_constructor_id)
                   & (a.a_driver_id < b.b_driver_id), "inner")
    return pairs.groupBy(
        F.col("a_race_year").alias("race_year"),
        F.col("a_constructor_id").alias("constructor_id"),
        F.col("a_driver_id").alias("driver_a"),
        F.col("b_driver_id").alias("driver_b"),
    ).agg(
        F.countDistinct("a_race_id").alias("races"),
        F.count(F.when(F.col("a_position_order") < F.col("b_position_order"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("b_position_order") < F.col("a_position_order"), 1)).alias("b_ahead"),
    )


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Total wins and the longest run of consecutive wins per winning driver.

    Gaps and islands: within a driver's ordered results, the difference of
    the overall row number and the row number among wins is constant along
    a run of wins.
    """
    rr = results_with_races(results, races).withColumn("win", F.col("position") == 1)
    order = ["race_year", "round", "race_id"]
    w_all = Window.partitionBy("driver_id").orderBy(*order)
    w_win = Window.partitionBy("driver_id", "win").orderBy(*order)
    wins = (rr.withColumn("island", F.row_number().over(w_all) - F.row_number().over(w_win))
            .where(F.col("win")))
    runs = wins.groupBy("driver_id", "island").agg(F.count(F.lit(1)).alias("run"))
    return runs.groupBy("driver_id").agg(
        F.sum("run").cast("bigint").alias("wins"),
        F.max("run").cast("bigint").alias("longest_streak"),
    )


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    rr = results_with_races(results, races)
    pos = F.col("position")
    return rr.groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.countDistinct("race_id").alias("races"),
        F.count(F.when(pos == 1, 1)).alias("wins"),
        F.count(F.when(pos.between(1, 3), 1)).alias("podiums"),
        F.count(pos).alias("classified"),
        F.sum(F.col("points").cast("double")).alias("points"),
    )


def whole_years_between(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``; a birthday on the day counts."""
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    rr = results_with_races(results, races).where(F.col("position") == 1)
    first = latest_per_key(rr, ["driver_id"], [F.col("race_date").asc_nulls_last(), F.col("race_id").asc()])
    dob = latest_snapshot(drivers, "driverId").select(F.col("driverId").alias("driver_id"), "dob")
    out = first.join(dob, "driver_id", "left")
    return out.select("driver_id", "race_id", "race_date",
                      whole_years_between(F.col("dob"), F.col("race_date")).alias("age_years"))


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    rr = results_with_races(results, races)
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    per_team = rr.groupBy("race_year", "constructor_id").agg(F.sum(pts).alias("points"))
    season = per_team.groupBy("race_year").agg(F.sum("points").alias("season_total"))
    out = per_team.join(season, "race_year", "inner")
    share = F.when(F.col("season_total") != 0, F.col("points") / F.col("season_total"))
    return out.select("race_year", "constructor_id", "points", share.alias("share"))


def finishing_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    rr = results_with_races(results, races)
    agg = rr.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("classified"),
    )
    return agg.withColumn("finish_rate", (F.col("classified") / F.col("entries")).cast("double"))


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    return results.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("resultId").alias("result_ids"),
        F.countDistinct("file_date").alias("batches"),
    ).where(F.col("rows") >= 2)


def batch_seasons(results: DataFrame, races: DataFrame, file_date: str) -> DataFrame:
    """Seasons of the races whose results arrived in one batch (race years from any batch)."""
    batch_races = results.where(F.col("file_date") == F.lit(file_date)).select("raceId").distinct()
    years = races.join(batch_races, "raceId", "left_semi")
    return years.select(F.col("year").alias("race_year")).where(F.col("race_year").isNotNull()).distinct()


def teammate_components(results: DataFrame) -> DataFrame:
    """Drivers linked, transitively, by ever sharing a team in a race.

    Within each (race, team) every driver is linked to the group's smallest
    driver id: a star with the same connectivity as all teammate pairs, but
    with one edge per driver instead of one per pair.
    """
    silver = rename_results(dedupe_results(results)).where(F.col("driver_id").isNotNull())
    grouped = silver.where(F.col("constructor_id").isNotNull())
    hub = F.min("driver_id").over(Window.partitionBy("race_id", "constructor_id"))
    edges = grouped.select(F.col("driver_id").alias("src"), hub.alias("dst"))
    nodes = silver.select(F.col("driver_id").alias("node")).distinct()
    labels = component_sizes(connected_components(nodes, edges))
    return labels.select(F.col("node").alias("driver_id"), F.col("component").alias("component_id"), "size")


def podium_classifier(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                      folds: int = 3) -> DataFrame:
    """Podium probability for every conformed result, from a model not trained on its race.

    Features are known before the start: grid slot (a pit-lane start
    counts as the back), qualifying position, the driver's podium rate in
    earlier races and the team's podiums in earlier races of the season. Folds are drawn
    by race, so a race's rows are all scored by one model that never saw it.
    """
    rr = results_with_races(results, races)
    quali = (qualifying.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
             .agg(F.min("position").alias("quali_position")))
    podium = F.col("position").between(1, 3).cast("int")
    before = Window.unboundedPreceding, -1
    by_driver = Window.partitionBy("driver_id").orderBy("race_date", "race_id").rowsBetween(*before)
    by_team_season = (Window.partitionBy("constructor_id", "race_year").orderBy("race_date", "race_id")
                      .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    feats = (rr.join(quali, ["race_id", "driver_id"], "left")
             .withColumn("podium", F.coalesce(podium, F.lit(0)))
             .select(
                 "race_id", "driver_id", "race_year", "constructor_id",
                 F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(40)).alias("slot"),
                 F.coalesce(F.col("quali_position"), F.lit(40)).alias("quali_slot"),
                 F.col("podium").alias("label"),
                 F.coalesce(F.sum("podium").over(by_driver), F.lit(0)).alias("driver_podiums_before"),
                 F.count(F.lit(1)).over(by_driver).alias("driver_starts_before"),
                 F.col("podium").alias("_p"), "race_date"))
    team_to_date = (feats.groupBy("constructor_id", "race_year", "race_date", "race_id")
                    .agg(F.sum("_p").alias("team_podiums_in_race")))
    team_before = team_to_date.select(
        "constructor_id", "race_year", "race_id",
        (F.sum("team_podiums_in_race").over(by_team_season) - F.col("team_podiums_in_race"))
        .alias("team_podiums_before"))
    feats = (feats.join(team_before, ["constructor_id", "race_year", "race_id"], "left")
             .withColumn("log_slot", F.log(F.col("slot")))
             .withColumn("driver_podium_rate",
                         F.col("driver_podiums_before") / (F.col("driver_starts_before") + 1)))
    scored = cross_fitted_probability(
        feats, "label",
        numeric=["slot", "log_slot", "quali_slot", "driver_podium_rate", "team_podiums_before"],
        categorical=[], group_key="race_id", keep=["race_id", "driver_id"], folds=folds, reg=0.1)
    return scored.select("race_id", "driver_id", "label", F.col("probability").alias("p_podium"))


# --- lap, pit stop and qualifying analytics -----------------------------------

def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """Lap rows equal in race, driver and lap are copies; keep one."""
    return lap_times.dropDuplicates(["raceId", "driverId", "lap"])


def rows_at_group_min(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the minimum of their group (ties kept).

    Aggregates the minimum first (partial aggregation, one small row per
    group), then joins it back, instead of sorting every row of a group in
    one task; a group may be very large (a circuit over all seasons).
    """
    mins = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.min(value).alias("__min"))
    return df.join(mins, on=group, how="inner").where(F.col(value) == F.col("__min")).drop("__min")


def fastest_laps_per_race(lap_times: DataFrame) -> DataFrame:
    # Copies do not change a minimum, so only the tied rows are deduplicated.
    best = distinct_laps(rows_at_group_min(lap_times, ["raceId"], "milliseconds"))
    return best.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "lap", "milliseconds", "time")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    laps = lap_times.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds")
    with_circuit = laps.join(latest_races(races).select("race_id", "circuit_id", "race_year"),
                             "race_id", "inner")
    best = rows_at_group_min(with_circuit, ["circuit_id"], "milliseconds").dropDuplicates(
        ["race_id", "driver_id", "lap"])
    return best.select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    laps = distinct_laps(lap_times)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    marked = laps.select(
        "raceId", "driverId", "lap",
        F.when(prev_lap == F.col("lap") - 1, F.signum(F.col("position") - prev_pos)).alias("move"),
    )
    return marked.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("lap").alias("laps"),
        F.count(F.when(F.col("move") < 0, 1)).alias("gains"),
        F.count(F.when(F.col("move") > 0, 1)).alias("losses"),
    )


def lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile lap time per race.

    ``percentile_approx`` keeps a mergeable sketch per group, so it
    aggregates map-side like a sum; rank error is at most n / accuracy and
    each answer is a lap time that occurred.
    """
    laps = distinct_laps(lap_times).where(F.col("milliseconds").isNotNull())
    agg = laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("milliseconds", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("race_id", "n", F.col("q")[0].cast("int").alias("p50_ms"),
                      F.col("q")[1].cast("int").alias("p95_ms"))


def race_time_consistency(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    silver = rename_results(dedupe_results(results)).where(F.col("milliseconds").isNotNull())
    laps = distinct_laps(lap_times).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps_timed"),
        F.when(F.count("milliseconds") == F.count(F.lit(1)),
               F.sum(F.col("milliseconds").cast("bigint"))).alias("lap_sum_ms"),
    )
    out = silver.select("race_id", "driver_id", "milliseconds", "laps").join(
        laps, ["race_id", "driver_id"], "inner")
    return out.select(
        "race_id", "driver_id", "milliseconds", "laps_timed", "lap_sum_ms",
        (F.col("milliseconds").cast("bigint") - F.col("lap_sum_ms")).alias("diff_ms"),
        (F.col("laps_timed") == F.col("laps")).alias("laps_match"),
    )


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.dropDuplicates(["raceId", "driverId", "stop"])


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    stops = distinct_stops(pit_stops)
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.countDistinct("stop").alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("slowest_ms"),
    )


def pit_stop_duration_check(pit_stops: DataFrame) -> DataFrame:
    stops = distinct_stops(pit_stops).withColumn("parsed_ms", duration_text_ms("duration").cast("int"))
    bad = stops.where(F.col("parsed_ms").isNull() | (F.col("parsed_ms") != F.col("milliseconds"))
                      | F.col("milliseconds").isNull())
    return bad.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                      "stop", "duration", "milliseconds", "parsed_ms")


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).cast("int")
    q = qualifying.select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                          F.col("driverId").alias("driver_id"), best.alias("best_ms"))
    pole = q.groupBy(F.col("race_id").alias("p_race_id")).agg(F.min("best_ms").alias("pole_ms"))
    out = q.join(pole, on=F.col("race_id").eqNullSafe(F.col("p_race_id")), how="left")
    return out.select("qualify_id", "race_id", "driver_id", "best_ms",
                      (F.col("best_ms") - F.col("pole_ms")).cast("int").alias("gap_ms"))


def season_calendar(races: DataFrame) -> DataFrame:
    latest = latest_snapshot(races, "raceId")
    return latest.groupBy(F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id")).agg(
        F.countDistinct("raceId").alias("races"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# --- checks over the raw feeds -------------------------------------------------

# Expectations per feed: (feed, expectation name, predicate that marks a failing row).
def racing_expectation_specs() -> list[tuple[str, str, Column]]:
    return [
        ("circuits", "id_present", F.col("circuitId").isNull()),
        ("races", "id_present", F.col("raceId").isNull()),
        ("races", "start_time_valid", F.coalesce(~is_valid_hms("time"), F.lit(True))),
        ("constructors", "id_present", F.col("constructorId").isNull()),
        ("drivers", "id_present", F.col("driverId").isNull()),
        ("results", "id_present", F.col("resultId").isNull()),
        ("results", "points_present", F.col("points").isNull()),
        ("pit_stops", "id_present", F.col("raceId").isNull()),
        ("pit_stops", "stop_under_minute", F.coalesce(F.col("milliseconds") >= 60000, F.lit(False))),
        ("lap_times", "id_present", F.col("raceId").isNull()),
        ("lap_times", "milliseconds_present", F.col("milliseconds").isNull()),
        ("qualifying", "id_present", F.col("qualifyId").isNull()),
    ]


# Documented relationships: (child feed, child column, parent feed, parent id column).
RELATIONSHIPS = [
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
]


def driver_elo_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Elo rating per driver from head-to-head finishing order, race by race in date order."""
    from strata.operators.ratings import elo_ratings

    classified = results_with_races(results, races).where(F.col("position").isNotNull())
    entries = classified.select(F.col("race_id").alias("event_id"), F.col("race_date").alias("event_order"),
                                F.col("driver_id").alias("player_id"), F.col("position").alias("place"))
    rated = elo_ratings(entries)
    return rated.select(F.col("player_id").alias("driver_id"), "rating",
                        F.col("events_rated").alias("races_rated"))


def driver_elo_ratings_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Elo rating per driver and season, each season starting anew.

    Seasons share nothing, so their races are rated side by side.
    """
    from strata.operators.ratings import elo_ratings

    classified = results_with_races(results, races).where(F.col("position").isNotNull())
    entries = classified.select(F.col("race_id").alias("event_id"), F.col("race_date").alias("event_order"),
                                F.struct("race_year", "driver_id").alias("player_id"),
                                F.col("position").alias("place"))
    return elo_ratings(entries).select("player_id.race_year", "player_id.driver_id", "rating",
                                       F.col("events_rated").alias("races_rated"))


def driver_and_car_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """What each driver adds to a result and what their cars add, as shares of the field beaten.

    A car is a team's entry of one season. 0.5 is an average driver or car.
    """
    from strata.operators.ratings import shared_credit

    race = Window.partitionBy("race_id")
    beaten = F.rank().over(race.orderBy(F.desc("position_order"))) - 1
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "position_order")) - 1
    scored = (results_with_races(results, races).withColumn("field", F.count(F.lit(1)).over(race))
              .where(F.col("field") >= 2)
              .select("driver_id", F.struct("race_year", "constructor_id").alias("team_id"),
                      ((beaten + level / 2) / (F.col("field") - 1)).alias("score")))
    credit = shared_credit(scored.select(F.col("driver_id").alias("player_id"), "team_id", F.col("score") - 0.5)
                           .toDF("player_id", "team_id", "score"))
    means = scored.groupBy("driver_id").agg(F.avg("score").alias("mean_score"))
    return credit.withColumnRenamed("player_id", "driver_id").join(means, "driver_id").select(
        "driver_id", F.col("entries").alias("results"), (F.col("effect") + 0.5).alias("driver_rating"),
        (F.col("team_effect") + 0.5).alias("car_rating"), "mean_score")


def standings_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's points, wins and rank after each round of a season.

    A driver's totals hold from the round they were reached in until the
    driver's next one, so a driver who sits a round out keeps a row.
    """
    entered = results_with_races(results, races)
    scored = entered.groupBy("race_year", "round", "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"))
    season = Window.partitionBy("race_year", "driver_id").orderBy("round")
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = scored.select(
        "race_year", "driver_id", F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins"),
        F.col("round").alias("since"), F.lead("round").over(season).alias("until"))
    rounds = entered.select("race_year", "round").distinct()
    held = totals.join(rounds, "race_year").where(
        (F.col("round") >= F.col("since")) & (F.col("until").isNull() | (F.col("round") < F.col("until"))))
    return rank_by_score(held.select("race_year", "round", "driver_id", "points", "wins"),
                         ["race_year", "round"], ["points", "wins"])


def retirements_by_cause(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Cars not classified per season and cause, in the latest wording of each status code."""
    retired = (dedupe_results(results).where(F.col("position").isNull())
               .join(latest_races(races), F.col("raceId") == F.col("race_id")))
    causes = latest_snapshot(status, "statusId").select("statusId", F.col("status").alias("cause"))
    return (retired.join(causes, "statusId", "left").groupBy("race_year", "cause")
            .agg(F.count(F.lit(1)).alias("retirements")))


# How each snapshot feed names its records.
SNAPSHOT_KEYS = {"circuits": "circuitId", "constructors": "constructorRef", "drivers": "driverId", "races": "raceId"}


def snapshot_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """What each landing batch added, changed or removed in the feeds that repeat all records every time.

    A record is compared with itself in the batches beside its own, so one
    shuffle by record does it all. Records without a key are left out.
    """
    parts = [_feed_changes(feeds[feed], feed, key) for feed, key in SNAPSHOT_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def _feed_changes(df: DataFrame, feed: str, key: str) -> DataFrame:
    values = sorted((c for c in df.columns if c not in (key, "file_date")), key=str.lower)
    # One row per batch, so this window stays small.
    by_date = Window.orderBy("file_date")
    batches = df.select("file_date").where(F.col("file_date").isNotNull()).distinct().select(
        "file_date", F.row_number().over(by_date).alias("batch"), F.lead("file_date").over(by_date).alias("following"))
    records = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("record_id"), "file_date")
               .agg(F.min(F.struct(*values)).alias("now")).join(batches, "file_date"))
    w = Window.partitionBy("record_id").orderBy("batch")
    beside = records.select("*", F.lag("now").over(w).alias("before"), F.lag("batch").over(w).alias("last_seen"),
                            F.lead("batch").over(w).alias("next_seen"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("now")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in values]))
    none = F.array().cast("array<string>")

    def event(date: str, change: str, columns: Column) -> Column:
        return F.struct(F.col(date).alias("file_date"), F.lit(change).alias("change"), columns.alias("changed_columns"))

    stayed = F.coalesce(F.col("last_seen") == F.col("batch") - 1, F.lit(False))
    events = F.array_compact(F.array(
        F.when(stayed & (F.size(differing) > 0), event("file_date", "changed", differing))
        .when(~stayed & (F.col("batch") > 1), event("file_date", "added", none)),
        F.when(F.col("following").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("batch") + 1),
               event("following", "removed", none))))
    return beside.select("record_id", F.inline(events)).select(
        F.lit(feed).alias("feed"), "record_id", "file_date", "change", "changed_columns")


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length and pace of each car's stints between pit stops, in races with any stop.

    A stop on a lap ends the stint with that lap. Groups are one car's laps
    in one race, so the exact median stays cheap.
    """
    laps = lap_times.groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("ms"))
    stops = pit_stops.groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("stops"))
    earlier = F.size(F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda s: s < F.col("lap")))
    return (laps.join(pit_stops.select("raceId").distinct(), "raceId", "left_semi")
            .join(stops, ["raceId", "driverId"], "left")
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                     (earlier + 1).alias("stint"))
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
                 F.median("ms").alias("median_lap_ms"), F.min("ms").alias("fastest_lap_ms")))


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Each car's elapsed time after every lap, and its gaps to the leader and to the next car ahead.

    A car's time is known as long as it has all laps from the first one, each
    with its milliseconds or a readable time text.
    """
    laps = lap_times.dropDuplicates(["raceId", "driverId", "lap"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        F.coalesce(F.col("milliseconds").cast("bigint"), lap_time_ms("time")).alias("ms"))
    timed = F.when(F.col("lap") > 0, F.col("ms"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    elapsed = F.when((F.col("lap") > 0) & (F.count(timed).over(so_far) == F.col("lap")), F.sum(timed).over(so_far))
    lap = Window.partitionBy("race_id", "lap")
    ahead = lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    known = laps.select("race_id", "driver_id", "lap", elapsed.alias("elapsed_ms"))
    return known.withColumns({
        "gap_to_leader_ms": F.col("elapsed_ms") - F.min("elapsed_ms").over(lap),
        "gap_ahead_ms": F.col("elapsed_ms") - F.when(F.col("elapsed_ms").isNotNull(), F.max("elapsed_ms").over(ahead))})


def driver_history(drivers: DataFrame) -> DataFrame:
    """Dated versions of every driver: runs of batches in which nothing about the driver changed.

    ``valid_to`` is the first batch after the run, null while the version
    lasts. A driver who was missing from a batch starts a new version.
    """
    facts = ["driver_ref", "number", "code", "name", "dob", "nationality"]
    records = drivers.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number", "code",
        flatten_name("name").alias("name"), "dob", "nationality", "file_date").distinct()
    # One row per batch, so numbering them takes one small task.
    batches = drivers.select("file_date").distinct().withColumn("batch", F.row_number().over(Window.orderBy("file_date")))
    own = Window.partitionBy("driver_id").orderBy("batch")
    now = F.struct("batch", *facts)
    follows = F.struct((F.lag("batch").over(own) + 1).alias("batch"), *(F.lag(c).over(own).alias(c) for c in facts))
    runs = (records.join(batches, "file_date").withColumn("starts", (~now.eqNullSafe(follows)).cast("int"))
            .withColumn("version", F.sum("starts").over(own)))
    versions = runs.groupBy("driver_id", "version", *facts).agg(
        F.min("file_date").alias("valid_from"), (F.max("batch") + 1).alias("batch"))
    return versions.join(batches.withColumnRenamed("file_date", "valid_to"), "batch", "left").select(
        "driver_id", *facts, "valid_from", "valid_to")
