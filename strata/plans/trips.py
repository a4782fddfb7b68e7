"""Bike-share trip datasets and analytics.

Bronze keeps the export as sent, stamped with run metadata; silver adds the
trip duration and start day; gold summarises per day and per station.
The analytics count *rides*: rows that share a ``ride_id`` are copies of
one ride and count once, while each row without a ``ride_id`` is a ride
of its own.

All days and hours are UTC. Durations are whole seconds of the end minus
whole seconds of the start, so means and rounding are computed exactly
from integer sums.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.columns import (
    SECONDS_PER_DAY,
    duration_minutes,
    duration_seconds,
    haversine_km,
    rounded_ratio,
    utc_date,
    utc_hour_start,
)
from strata.functions.lineage import RunContext, stamp_run_metadata
from strata.operators.learning import cross_fitted_probability
from strata.operators.balance import running_extremes
from strata.operators.graph import component_sizes, connected_components, pagerank
from strata.operators.relational import rank_by_score
from strata.sinks.tables import check_schema
from strata.sources.schemas import TRIPS_DDL

TRIPS_BRONZE_DDL = TRIPS_DDL + ", metadata MAP<STRING, STRING>"
TRIPS_SILVER_DDL = (
    "ride_id STRING, trip_start_date DATE, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "start_station_name STRING, end_station_name STRING, trip_duration_mins DOUBLE, "
    "metadata MAP<STRING, STRING>"
)
DAILY_RIDE_SUMMARY_DDL = (
    "trip_start_date DATE, max_trip_duration_mins DOUBLE, min_trip_duration_mins DOUBLE, "
    "avg_trip_duration_mins DOUBLE, total_trips BIGINT"
)
DAILY_STATION_PERFORMANCE_DDL = (
    "trip_start_date DATE, start_station_name STRING, avg_trip_duration_mins DOUBLE, "
    "total_trips BIGINT"
)

EXPORT_MONTH_START = "2025-06-01 00:00:00"
EXPORT_MONTH_END = "2025-07-01 00:00:00"


# --- layers ------------------------------------------------------------------

def trips_bronze(export: DataFrame, run: RunContext) -> DataFrame:
    """The export checked against its 13-column schema, stamped with run metadata."""
    return stamp_run_metadata(check_schema(export, TRIPS_DDL), run)


def trips_silver(bronze: DataFrame, run: RunContext) -> DataFrame:
    """Duration in minutes and UTC start day; nothing filtered or deduplicated."""
    out = bronze.select(
        "ride_id",
        utc_date("started_at").alias("trip_start_date"),
        "started_at", "ended_at", "start_station_name", "end_station_name",
        duration_minutes("started_at", "ended_at").alias("trip_duration_mins"),
    )
    return stamp_run_metadata(out, run)


def _whole_seconds_of(minutes_col: str) -> F.Column:
    # Silver minutes are whole seconds / 60, so this recovers the seconds exactly.
    return F.round(F.col(minutes_col) * 60).cast("bigint")


def ride_totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Durations in whole seconds and numbers of trips per ``keys``, which the daily gold tables are made from."""
    secs = _whole_seconds_of("trip_duration_mins")
    return silver.groupBy(*keys).agg(
        F.max(secs).alias("max_s"), F.min(secs).alias("min_s"),
        F.sum(secs).alias("sum_s"), F.count(secs).alias("n"),
        F.count("ride_id").alias("total_trips"),
    )


def daily_ride_summary(silver: DataFrame, station_totals: DataFrame | None = None) -> DataFrame:
    """Per start day: longest, shortest and mean duration (2 decimals) and trips.

    Added up from ``station_totals``, the totals per start day and start
    station name, where these are at hand.
    """
    if station_totals is None:
        agg = ride_totals(silver, "trip_start_date")
    else:
        agg = station_totals.groupBy("trip_start_date").agg(
            F.max("max_s").alias("max_s"), F.min("min_s").alias("min_s"),
            *(F.sum(c).alias(c) for c in ("sum_s", "n", "total_trips")))
    return agg.select(
        "trip_start_date",
        rounded_ratio("max_s", F.lit(60)).alias("max_trip_duration_mins"),
        rounded_ratio("min_s", F.lit(60)).alias("min_trip_duration_mins"),
        rounded_ratio("sum_s", F.col("n") * 60).alias("avg_trip_duration_mins"),
        "total_trips",
    )


def daily_station_performance(silver: DataFrame, station_totals: DataFrame | None = None) -> DataFrame:
    """Per start day and start station name (as written): mean duration and trips.

    Taken from ``station_totals``, as in :func:`daily_ride_summary`.
    """
    if station_totals is None:
        station_totals = ride_totals(silver, "trip_start_date", "start_station_name")
    return station_totals.select(
        "trip_start_date", "start_station_name",
        rounded_ratio("sum_s", F.col("n") * 60).alias("avg_trip_duration_mins"),
        "total_trips",
    )


# Rides per day, station and duration: what several exports' summaries are put together from.
TRIP_DURATIONS_DDL = ("trip_start_date DATE, start_station_name STRING, seconds BIGINT, trips BIGINT, "
                      "total_trips BIGINT")


def trip_durations(silver: DataFrame) -> DataFrame:
    """Silver trips counted by start day, start station and duration in whole seconds."""
    return (silver.groupBy("trip_start_date", "start_station_name", _whole_seconds_of("trip_duration_mins").alias("seconds"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count("ride_id").alias("total_trips")))


def _mean_minutes() -> F.Column:
    timed = F.when(F.col("seconds").isNotNull(), F.col("trips"))
    return rounded_ratio(F.sum(F.col("seconds") * F.col("trips")), F.sum(timed) * 60).alias("avg_trip_duration_mins")


def summary_of_durations(durations: DataFrame) -> DataFrame:
    """The daily ride summary with the median and 95th percentile, from counted durations.

    The percentile q of n durations is the one at place ceil(q * n).
    """
    daily = durations.groupBy("trip_start_date").agg(
        rounded_ratio(F.max("seconds"), F.lit(60)).alias("max_trip_duration_mins"),
        rounded_ratio(F.min("seconds"), F.lit(60)).alias("min_trip_duration_mins"),
        _mean_minutes(), F.sum("total_trips").alias("total_trips"))
    timed = durations.where("seconds IS NOT NULL").groupBy("trip_start_date", "seconds").agg(F.sum("trips").alias("n"))
    day = Window.partitionBy("trip_start_date")
    placed = timed.withColumns({"upto": F.sum("n").over(day.orderBy("seconds")), "all": F.sum("n").over(day)})

    def percentile(percent: int) -> F.Column:
        return (F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("seconds"))) / 60)

    quantiles = placed.groupBy("trip_start_date").agg(percentile(50).alias("median_trip_duration_mins"),
                                                      percentile(95).alias("p95_trip_duration_mins"))
    quantiles = quantiles.withColumnRenamed("trip_start_date", "day")
    return daily.join(quantiles, F.col("trip_start_date").eqNullSafe(F.col("day")), "left").drop("day")


def station_performance_of_durations(durations: DataFrame) -> DataFrame:
    return durations.groupBy("trip_start_date", "start_station_name").agg(
        _mean_minutes(), F.sum("total_trips").alias("total_trips"))


# Rules that keep a ride out of the conformed tables, in alphabetical order.
TRIP_RULES = ("end_present", "non_negative_duration", "ride_id_once", "ride_id_present")


def with_broken_rules(trips: DataFrame) -> DataFrame:
    """Add ``reasons``, the names of all quality rules that a row breaks.

    Of rows that repeat a ``ride_id`` all but one break ``ride_id_once``. Rows
    without an id are spread by their other columns, so that they never meet in one task.
    """
    copies = Window.partitionBy("ride_id", "spread").orderBy("started_at")
    broken = {
        "end_present": F.col("ended_at").isNull(),
        "non_negative_duration": F.col("ended_at") < F.col("started_at"),
        "ride_id_once": F.col("ride_id").isNotNull() & (F.col("copy") > 1),
        "ride_id_present": F.col("ride_id").isNull(),
    }
    spread = F.when(F.col("ride_id").isNull(), F.xxhash64(*trips.columns))
    return (trips.withColumn("spread", spread).withColumn("copy", F.row_number().over(copies))
            .withColumn("reasons", F.array_compact(F.array(*(F.when(broken[r], F.lit(r)) for r in TRIP_RULES))))
            .drop("spread", "copy"))


# --- rides -------------------------------------------------------------------

def distinct_rides(trips: DataFrame) -> DataFrame:
    """One row per ride: copies sharing a ``ride_id`` collapse, NULL-id rows all stay.

    The two parts are handled apart so that NULL ids never form one hot
    group; the dedupe aggregates map-side before its shuffle.
    """
    keyed = trips.where(F.col("ride_id").isNotNull()).dropDuplicates(["ride_id"])
    return keyed.unionByName(trips.where(F.col("ride_id").isNull()))


def trips_deduplicated(trips: DataFrame) -> DataFrame:
    return distinct_rides(trips)


def _day(col: str = "started_at") -> F.Column:
    return utc_date(col)


def hourly_station_departures(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips).where(F.col("start_station_id").isNotNull())
    return rides.groupBy("start_station_id", utc_hour_start("started_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(F.col("member_casual") == "member", 1)).alias("member_departures"),
    )


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips).select("start_station_id", "end_station_id", "started_at", "ended_at")
    dep = rides.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), _day("started_at").alias("day"),
        F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = rides.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull()).select(
        F.col("end_station_id").alias("station_id"), _day("ended_at").alias("day"),
        F.lit(0).alias("d"), F.lit(1).alias("a"))
    flows = dep.unionByName(arr).groupBy("station_id", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at the start of a day to never run empty or full."""
    def change(station: str, at: str, bikes: int) -> F.Column:
        return F.struct(F.col(station).alias("station_id"), F.col(at).alias("at"), F.lit(bikes).alias("change"))

    changes = distinct_rides(trips).select(F.inline(F.array(
        change("start_station_id", "started_at", -1), change("end_station_id", "ended_at", 1),
    ))).where("station_id IS NOT NULL AND at IS NOT NULL")
    days = running_extremes(changes.withColumn("day", utc_date("at")), ["station_id", "day"], step_minutes=60)
    return days.select("station_id", "day", (-F.col("lowest")).alias("bikes_needed"),
                       F.col("highest").alias("docks_needed"), "net")


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """The most bikes on the road at once, and how many on average, in every clock hour (UTC) with any.

    A ride is cut into one piece per hour it touches; it ends just before ``ended_at``.
    """
    hour, micros = 3_600_000_000, "unix_micros({})"
    rides = distinct_rides(trips).where("ended_at > started_at").select(
        F.expr(micros.format("started_at")).alias("a"), F.expr(micros.format("ended_at")).alias("b"))
    pieces = (rides.withColumn("hour", F.explode(F.sequence(F.expr(f"a div {hour}"), F.expr(f"(b - 1) div {hour}"))))
              .select("hour", F.greatest("a", F.col("hour") * hour).alias("a"),
                      F.least("b", (F.col("hour") + 1) * hour).alias("b")))
    ends = F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("b").alias("at"), F.lit(-1).alias("change"))))
    peaks = running_extremes(pieces.select("hour", ends.alias("e")).select(
        "hour", F.timestamp_micros("e.at").alias("at"), "e.change"), ["hour"])
    used = pieces.groupBy("hour").agg(F.sum(F.col("b") - F.col("a")).alias("micros"))
    return peaks.join(used, "hour").select(
        F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), F.col("highest").alias("peak_bikes"),
        (F.col("micros") / hour).alias("mean_bikes"))


def rider_type_daily_split(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips)
    secs = duration_seconds("started_at", "ended_at")
    agg = rides.groupBy(_day().alias("day"), "member_casual").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(secs).alias("sum_s"), F.count(secs).alias("n"),
    )
    return agg.select("day", "member_casual", "rides",
                      F.when(F.col("n") > 0, F.col("sum_s") / (F.col("n") * 60.0)).alias("avg_duration_mins"))


def rideable_type_mix(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips)
    per = rides.groupBy("rideable_type", "member_casual").agg(F.count(F.lit(1)).alias("rides"))
    all_rides = per.select(F.sum("rides")).scalar()
    return per.select("rideable_type", "member_casual", "rides",
                      (F.col("rides") / all_rides).alias("share"))


def top_routes_daily(trips: DataFrame, top: int = 10) -> DataFrame:
    rides = distinct_rides(trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    per = rides.groupBy(_day().alias("day"), "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"))
    ranked = rank_by_score(per, ["day"], ["rides"])
    return ranked.where(F.col("rank") <= top)


def busiest_start_stations(trips: DataFrame, top: int = 20) -> DataFrame:
    rides = distinct_rides(trips)
    per = rides.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("rides"))
    all_rides = per.select(F.sum("rides")).scalar()
    stations = per.where(F.col("start_station_id").isNotNull())
    ranked = rank_by_score(stations, [], ["rides"]).where(F.col("rank") <= top)
    return ranked.select("start_station_id", "rides", "rank",
                         (F.col("rides") / all_rides).alias("share"))


def round_trips_by_station(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips).where(F.col("start_station_id").isNotNull())
    agg = rides.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), 1)).alias("round_trips"),
    )
    return agg.withColumn("round_trip_share", (F.col("round_trips") / F.col("rides")).cast("double"))


def trip_distance_stats(trips: DataFrame) -> DataFrame:
    rides = distinct_rides(trips)
    km = haversine_km("start_lat", "start_lng", "end_lat", "end_lng")
    return rides.groupBy(_day().alias("day"), "rideable_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(km).alias("measured"),
        F.avg(km).alias("avg_km"),
        F.max(km).alias("max_km"),
    )


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration percentiles per day from a mergeable sketch.

    Rank error is at most n / accuracy, and each value is a duration that
    occurred that day.
    """
    rides = distinct_rides(trips)
    secs = duration_seconds("started_at", "ended_at")
    timed = rides.select(_day().alias("day"), secs.alias("s")).where(F.col("s").isNotNull())
    agg = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("day", "n", *[(F.col("q")[i] / 60.0).alias(name) for i, name in
                                    enumerate(["p50_mins", "p90_mins", "p99_mins"])])


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct routes per day (HyperLogLog++, relative error ``rsd``)."""
    routes = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    route = F.concat_ws("\u0000", "start_station_id", "end_station_id")
    return routes.groupBy(_day().alias("day")).agg(
        F.approx_count_distinct(route, rsd).alias("routes"))


def late_trip_rows(trips: DataFrame, month_start: str = EXPORT_MONTH_START) -> DataFrame:
    """Rows starting before the export month, with whole days early (rounded down)."""
    start_micros = F.lit(_utc_micros(month_start))
    # A plain comparison with a timestamp literal, so the filter reaches the Parquet scan.
    early = trips.where(F.col("started_at") < F.lit(pd.Timestamp(month_start, tz="UTC").to_pydatetime()))
    days = F.floor((start_micros - F.unix_micros("started_at")) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return early.select("ride_id", "started_at", "start_station_name", days.cast("int").alias("days_early"))


def _utc_micros(text: str) -> int:
    ts = pd.Timestamp(text, tz="UTC")
    return int(ts.value // 1000)


def trip_expectations(trips: DataFrame, month_start: str = EXPORT_MONTH_START,
                      month_end: str = EXPORT_MONTH_END) -> DataFrame:
    """Rows failing each named data-quality expectation, always all seven."""
    lo, hi = _utc_micros(month_start), _utc_micros(month_end)
    start_us = F.unix_micros("started_at")
    copies = (trips.where(F.col("ride_id").isNotNull()).groupBy("ride_id")
              .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))
    repeated = copies.select(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar()

    def untrimmed(c: str) -> F.Column:
        return F.coalesce(F.col(c) != F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), F.lit(False))

    counts = trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("ride_id").isNull(), 1)).alias("ride_id_present"),
        F.count(F.when(F.col("ended_at").isNull(), 1)).alias("end_present"),
        F.count(F.when(F.col("ended_at") < F.col("started_at"), 1)).alias("non_negative_duration"),
        F.count(F.when((start_us < lo) | (start_us >= hi), 1)).alias("within_month"),
        F.count(F.when(F.col("start_station_name").isNull(), 1)).alias("start_station_known"),
        F.count(F.when(untrimmed("start_station_name") | untrimmed("end_station_name"), 1))
        .alias("name_trimmed"),
    ).withColumn("ride_id_once", repeated)
    names = ["ride_id_present", "ride_id_once", "end_present", "non_negative_duration",
             "within_month", "start_station_known", "name_trimmed"]
    stack = "stack(7, " + ", ".join(f"'{n}', `{n}`" for n in names) + ") as (expectation, failed)"
    return counts.selectExpr(stack, "total").select("expectation", F.col("failed").cast("bigint"), "total")


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each text (NULL stays NULL)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def station_name_conflicts(trips: DataFrame) -> DataFrame:
    """Station ids seen under two or more names, after trimming and NFC normalisation.

    Occurrences are first counted per exact (id, name) pair, map-side; only
    those distinct pairs go through the normaliser.
    """
    start = trips.select(F.col("start_station_id").alias("station_id"),
                         F.col("start_station_name").alias("name"))
    end = trips.select(F.col("end_station_id").alias("station_id"),
                       F.col("end_station_name").alias("name"))
    seen = start.unionByName(end).where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
    pairs = seen.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("occ"))
    trimmed = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    norm = pairs.withColumn("compared", nfc(trimmed))
    per = norm.groupBy("station_id").agg(
        F.countDistinct("compared").alias("names"),
        F.sum("occ").cast("bigint").alias("occurrences"),
    )
    return per.where(F.col("names") >= 2)


def station_directory(trips: DataFrame) -> DataFrame:
    """One name and position per station id, from every start and end of a ride.

    The name is the most frequent one, trimmed and in NFC form; of equally
    frequent names, the first in code point order. The position is the exact
    median of each coordinate. Every use of a station gives two rows, one
    with its position and one with its name, so that one aggregation finds
    the medians of each station and counts its spellings.
    """
    def row(side: str, name: F.Column, lat: F.Column, lng: F.Column) -> F.Column:
        return F.struct(F.col(f"{side}_station_id").alias("station_id"), name.alias("name"),
                        lat.alias("lat"), lng.alias("lng"))

    no_name, no_degrees = F.lit(None).cast("string"), F.lit(None).cast("double")
    rows = [r for side in ("start", "end") for r in (
        row(side, no_name, F.col(f"{side}_lat"), F.col(f"{side}_lng")),
        row(side, F.coalesce(f"{side}_station_name", F.lit("")), no_degrees, no_degrees))]
    seen = distinct_rides(trips).select(F.inline(F.array(*rows))).where(F.col("station_id").isNotNull())
    spelled = seen.groupBy("station_id", "name").agg(
        F.percentile("lat", 0.5).alias("lat"), F.percentile("lng", 0.5).alias("lng"), F.count(F.lit(1)).alias("n"))
    named = (spelled.withColumn("name", nfc(F.regexp_replace("name", r"^\s+|\s+$", ""))).groupBy("station_id", "name")
             .agg(F.max("lat").alias("lat"), F.max("lng").alias("lng"), F.sum("n").alias("n")))
    # The row without a name has the station's position and its number of uses.
    return named.groupBy("station_id").agg(
        F.min(F.when(F.col("name") != "", F.struct(-F.col("n"), "name")))["name"].alias("name"),
        F.max("lat").alias("lat"), F.max("lng").alias("lng"),
        F.max(F.when(F.col("name").isNull(), F.col("n"))).alias("uses"))


# --- demand ------------------------------------------------------------------

def station_demand_forecast(trips: DataFrame, history_start: str = EXPORT_MONTH_START,
                            cut_off: str = "2025-06-24 00:00:00", end: str = EXPORT_MONTH_END,
                            strength: float = 20.0) -> DataFrame:
    """Expected departures per station and UTC hour from ``cut_off`` to ``end``, beside the actual ones.

    Learns from rides before ``cut_off`` only. A station's mean hourly
    departures follow the city's pattern by hour of day, weekdays and weekends
    apart; each station then bends that pattern towards its own counts, the
    more the more rides it has (``strength`` is how many rides the city's
    pattern weighs). Stations without a departure in the history have no rows.
    """
    first, now, last = (_utc_micros(t) // 3_600_000_000 for t in (history_start, cut_off, end))

    def with_slot(df: DataFrame) -> DataFrame:
        weekend = F.pmod(F.floor(F.col("h") / 24) + 4, F.lit(7)).isin(0, 6)  # day 0 was a Thursday
        return df.withColumn("slot", F.pmod("h", F.lit(24)) + F.when(weekend, 24).otherwise(0))

    rides = distinct_rides(trips.select("ride_id", "start_station_id", "started_at"))
    hourly = (rides.where(F.col("start_station_id").isNotNull())
              .groupBy("start_station_id", F.floor(F.unix_seconds("started_at") / 3600).alias("h"))
              .agg(F.count(F.lit(1)).alias("departures"))
              .where((F.col("h") >= first) & (F.col("h") < last)))
    own = (with_slot(hourly.where(F.col("h") < now)).groupBy("start_station_id", "slot")
           .agg(F.sum("departures").alias("own")))
    hours = with_slot(trips.sparkSession.range(first, now).toDF("h")).groupBy("slot").agg(
        F.count(F.lit(1)).alias("hours"))
    city = own.groupBy("slot").agg(F.sum("own").alias("city"))
    total = own.select(F.sum("own")).scalar()
    pattern = hours.join(city, "slot", "left").select(
        "slot", "hours", (F.coalesce("city", F.lit(0)) / F.col("hours") * (now - first) / total).alias("level"))
    coming = with_slot(own.groupBy("start_station_id").agg((F.sum("own") / (now - first)).alias("mean"))
                       .withColumn("h", F.explode(F.sequence(F.lit(now), F.lit(last - 1)))))
    usual = F.col("mean") * F.coalesce("level", F.lit(1.0))
    bend = ((F.coalesce("own", F.lit(0)) + strength)
            / (usual * F.coalesce("hours", F.lit(0)) + strength))
    return (coming.join(pattern, "slot", "left").join(own, ["start_station_id", "slot"], "left")
            .join(hourly, ["start_station_id", "h"], "left")
            .select("start_station_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
                    F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
                    (usual * bend).alias("predicted")))


# --- ride network ------------------------------------------------------------

def station_nodes(trips: DataFrame) -> DataFrame:
    """Every non-NULL start or end station id."""
    return (trips.select(F.col("start_station_id").alias("node"))
            .unionByName(trips.select(F.col("end_station_id").alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def station_route_components(trips: DataFrame) -> DataFrame:
    """Stations grouped into networks linked by rides; the component id is its smallest id."""
    edges = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
             .distinct())
    labels = connected_components(station_nodes(trips), edges)
    return component_sizes(labels).select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "size")


def station_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank of stations over the directed graph of rides between different stations."""
    rides = distinct_rides(trips)
    edges = (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                         & (F.col("start_station_id") != F.col("end_station_id")))
             .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = pagerank(station_nodes(trips), edges)
    return ranks.select(F.col("node").alias("station_id"), "rank")


# --- rider type model --------------------------------------------------------

def rider_type_classifier(trips: DataFrame, folds: int = 3) -> DataFrame:
    """Membership probability for every ride, from a model not trained on that ride.

    Features describe the ride only: start hour and weekday, duration, bike
    type, whether it returned to its start and straight-line distance. Never
    the ride id or the label.
    """
    rides = distinct_rides(trips).where(F.col("ride_id").isNotNull())
    secs = duration_seconds("started_at", "ended_at")
    feats = rides.select(
        "ride_id",
        (F.col("member_casual") == "member").cast("int").alias("label"),
        F.pmod(F.floor(F.unix_seconds("started_at") / 3600), F.lit(24)).alias("hour"),
        F.dayofweek(utc_date("started_at")).alias("weekday"),
        F.log1p(F.greatest(secs, F.lit(0))).alias("log_duration"),
        (secs < 0).cast("int").alias("negative"),
        F.col("ended_at").isNull().cast("int").alias("lost"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("int").alias("round_trip"),
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("km"),
        "rideable_type",
    )
    scored = cross_fitted_probability(
        feats, "label",
        numeric=["log_duration", "negative", "lost", "round_trip", "km"],
        categorical=["hour", "weekday", "rideable_type"], group_key="ride_id", keep=["ride_id"],
        folds=folds)
    return scored.select("ride_id", "label", F.col("probability").alias("p_member"))
