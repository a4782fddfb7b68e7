"""Loads from the dated landing area into the layered tables.

The landing area holds one folder per batch, ``<landing_root>/<file_date>/``,
with the eight racing feeds in their native formats (see
:data:`strata.sources.feeds.RACING_FEEDS`). Three kinds of load:

* :func:`load_bronze` reads one feed of one batch into its bronze table.
* :func:`load_racing_batch` takes one batch through every layer and
  replaces all 19 tables with what that batch alone gives.
* :func:`backfill_batches` loads every batch into tables that keep history,
  touching only the partitions that the new ones change. It resumes after a
  stop, and loads a batch again when its files were replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import stamp_batch, stamp_load_time
from strata.jobs.racing import BY_SEASON, SILVER_LAYOUTS, affected_races, seasons_of
from strata.operators.quality import reconcile_layers as reconcile
from strata.plans import racing as R
from strata.session import TableStore
from strata.sinks.tables import (
    Layout,
    clear_partitions,
    overwrite_partitions,
    read_table,
    replace_partitions,
    table_exists,
    write_overwrite,
)
from strata.sources.feeds import RACING_FEEDS, path_exists, read_files, scan_dated_batch
from strata.sources.schemas import RACING_FEED_NAMES, RACING_SCHEMAS

# Bronze layouts: races by season year, results by a race bucket.
BRONZE_LAYOUTS = {name: Layout() for name in RACING_FEED_NAMES}
BRONZE_LAYOUTS["races"] = Layout(column="year")
BRONZE_LAYOUTS["results"] = Layout(bucket_of="raceId", buckets=64)

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def bronze_ddl(feed: str) -> str:
    return RACING_SCHEMAS[feed] + ", file_date STRING, data_source STRING, ingestion_date TIMESTAMP"


def bronze_frame(spark: SparkSession, landing_root: str, file_date: str, feed: str,
                 data_source: str) -> DataFrame:
    """One feed of one batch, typed, with ``file_date``, ``data_source`` and load time."""
    raw = scan_dated_batch(spark, landing_root, file_date, feed)
    return stamp_load_time(stamp_batch(raw, data_source, file_date))


def load_bronze(spark: SparkSession, landing_root: str, file_date: str, feed: str,
                store: TableStore, data_source: str = "landing") -> DataFrame:
    """Replace bronze ``feed`` with one batch of the feed; returns the table read back."""
    path = store.path("bronze", feed)
    layout = BRONZE_LAYOUTS[feed]
    write_overwrite(bronze_frame(spark, landing_root, file_date, feed, data_source), path, layout)
    return read_table(spark, path, bronze_ddl(feed), layout)


def _count_table(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")


def load_racing_batch(spark: SparkSession, landing_root: str, file_date: str, store: TableStore,
                      data_source: str = "landing") -> DataFrame:
    """Run one batch through bronze, silver and gold, replacing every table.

    Steps run in order and each reads the table the step before wrote; a
    failure raises and stops the run. Rerunning the same batch rewrites the
    same tables. Returns the row count of each of the 19 tables.
    """
    written: dict[str, DataFrame] = {}
    bronze = {}
    for feed in RACING_FEED_NAMES:
        bronze[feed] = load_bronze(spark, landing_root, file_date, feed, store, data_source)
        written[f"{feed}_bronze"] = bronze[feed]
    silver = {}
    for feed in RACING_FEED_NAMES:
        path = store.path("silver", feed)
        write_overwrite(R.SILVER_BUILDERS[feed](bronze[feed]), path, SILVER_LAYOUTS[feed])
        silver[feed] = read_table(spark, path, R.SILVER_DDL[feed], SILVER_LAYOUTS[feed])
        written[f"{feed}_silver"] = silver[feed]
    rr_path = store.path("gold", "race_results")
    write_overwrite(R.race_results(silver["results"], silver["races"], silver["circuits"],
                                   silver["drivers"], silver["constructors"]), rr_path, BY_SEASON)
    rr = read_table(spark, rr_path, R.RACE_RESULTS_DDL, BY_SEASON)
    written["race_results"] = rr
    for name, builder, ddl in (("driver_standings", R.driver_standings, R.DRIVER_STANDINGS_DDL),
                               ("constructor_standings", R.constructor_standings,
                                R.CONSTRUCTOR_STANDINGS_DDL)):
        path = store.path("gold", name)
        write_overwrite(builder(rr), path, BY_SEASON)
        written[name] = read_table(spark, path, ddl, BY_SEASON)
    parts = [_count_table(name, df) for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Dimension pairs checked after a batch load: bronze table, silver table, silver key.
RECONCILE_PAIRS = (
    ("circuits", ["circuit_id"]),
    ("races", ["race_id"]),
    ("constructors", ["constructor_ref"]),
    ("drivers", ["driver_id"]),
)


def reconcile_layers(spark: SparkSession, store: TableStore) -> DataFrame:
    """Compare each bronze dimension with its silver table and append the report.

    The report rows are appended to the ``validation`` table and returned.
    """
    pairs = [(f"{feed}_bronze", store.path("bronze", feed), f"{feed}_silver",
              store.path("silver", feed), keys) for feed, keys in RECONCILE_PAIRS]
    report = reconcile(spark, pairs).withColumn("checked_at", F.current_timestamp())
    path = store.path("gold", "validation")
    report.write.mode("append").parquet(path)
    stamp = spark.read.parquet(path).agg(F.max("checked_at")).first()[0]
    return (spark.read.parquet(path).where(F.col("checked_at") == F.lit(stamp))
            .drop("checked_at"))


# --- backfill with history -----------------------------------------------------

def landing_batches(spark: SparkSession, landing_root: str) -> list[str]:
    """Dated batch folders present in the landing area, oldest first.

    Lists the folder names through the cluster's file system; a name
    counts when it starts with a digit and the folder holds at least one
    feed.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name[:1].isdigit():
            if any(path_exists(spark, RACING_FEEDS[f].batch_path(landing_root, name))
                   for f in RACING_FEED_NAMES):
                names.append(name)
    return sorted(names)


HISTORY = Layout(column="file_date")


def _history_ddl(feed: str) -> str:
    return RACING_SCHEMAS[feed] + ", data_source STRING, ingestion_date TIMESTAMP, file_date STRING"


def _progress_path(store: TableStore) -> str:
    return store.scratch("backfill_progress")


def landed_files(spark: SparkSession, landing_root: str, file_date: str) -> str:
    """The files of one batch with size and time each, as one text that changes when the batch is sent again."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing_root.rstrip('/')}/{file_date}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed, files = fs.listFiles(folder, True), []
    while listed.hasNext():
        file = listed.next()
        files.append(f"{file.getPath().toUri().getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(files))


def completed_batches(spark: SparkSession, store: TableStore) -> tuple[dict[str, str], int]:
    """What each loaded batch consisted of, and how many runs have loaded any."""
    path = _progress_path(store)
    if not table_exists(spark, path):
        return {}, 0
    rows = spark.read.schema("file_date STRING, files STRING, run INT").parquet(path).collect()
    return {r.file_date: r.files for r in rows}, max((r.run or 0 for r in rows), default=0)


def _mark_done(spark: SparkSession, store: TableStore, files: dict[str, str], run: int) -> None:
    marker = spark.createDataFrame([(f, run, d) for d, f in files.items()], "files STRING, run INT, file_date STRING")
    overwrite_partitions(marker, _progress_path(store), HISTORY)


def backfill_batches(spark: SparkSession, landing_root: str, store: TableStore,
                     data_source: str = "landing") -> DataFrame:
    """Load every landing batch that is new or was sent again into tables that keep history.

    A batch is known by its files with their sizes and times, so a batch sent
    again under its old date is loaded anew, and rows that it no longer holds
    go from every layer. All others are skipped. The pending batches go
    through in one set-based pass, which gives the same tables as loading them
    one by one in date order, also when an older batch lands late:

    * bronze keeps each batch as its own ``file_date`` partition;
    * a silver dimension has, per id, the row of the latest loaded batch;
    * silver facts rebuild only the race buckets that the pending batches had
      or have rows for;
    * gold rebuilds only the seasons of races that any change reaches, found by
      comparing the new dimensions with the stored ones.

    What has to be rebuilt is noted before the tables that tell it are
    replaced, and the batches are recorded after gold. So a run that stops
    anywhere ends, when run again, with the same tables.

    Returns one row per (file_date, feed) with the feed's rows in that batch.
    """
    done, runs = completed_batches(spark, store)
    landed = {d: landed_files(spark, landing_root, d) for d in landing_batches(spark, landing_root)}
    pending = {d: files for d, files in landed.items() if done.get(d) != files}
    if pending:
        _backfill_pending(spark, landing_root, store, sorted(pending), runs + 1, data_source)
        _mark_done(spark, store, pending, runs + 1)
    return batch_volumes(spark, store)


def run_concurrently(steps) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure.

    The scheduler interleaves their tasks on the cluster, so small per-table
    jobs do not wait for each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def _write_or_merge_partitions(spark: SparkSession, df: DataFrame, path: str, layout: Layout) -> None:
    if table_exists(spark, path):
        overwrite_partitions(df, path, layout)
    else:
        write_overwrite(df, path, layout)


def _pending_rows(spark: SparkSession, landing_root: str, feed: str, pending: list[str],
                  data_source: str) -> DataFrame:
    spec = RACING_FEEDS[feed]
    paths = [spec.batch_path(landing_root, d) for d in pending
             if path_exists(spark, spec.batch_path(landing_root, d))]
    if not paths:
        return spark.createDataFrame([], _history_ddl(feed))
    df = read_files(spark, paths, spec.format, spec.schema, spec.options)
    folder = F.regexp_extract(F.col("_metadata.file_path"),
                              r"/([0-9][^/]*)/" + spec.file.replace(".", r"\.") + r"(/|$)", 1)
    return stamp_load_time(df.withColumn("data_source", F.lit(data_source))).withColumn("file_date", folder)


def _stored(spark: SparkSession, path: str, ddl: str, layout: Layout) -> DataFrame:
    """The table as read back, or no rows if there is none yet."""
    return read_table(spark, path, ddl, layout) if table_exists(spark, path) else spark.createDataFrame([], ddl)


def _note(rows: DataFrame, path: str) -> DataFrame:
    """Add rows to what this run has noted, also before a stop, and return all of it."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).distinct()


def _backfill_pending(spark: SparkSession, landing_root: str, store: TableStore, pending: list[str], run: int,
                      data_source: str) -> None:
    def history(feed: str) -> DataFrame:
        return _stored(spark, store.path("bronze", f"{feed}_history"), _history_ddl(feed), HISTORY)

    def races_of(feed: str) -> DataFrame:
        return (history(feed).where(F.col("file_date").isin(pending)).select(F.lit(feed).alias("feed"), "raceId")
                .distinct())

    def fact_races() -> DataFrame:
        return reduce(DataFrame.unionByName, map(races_of, FACTS))

    notes = store.scratch(f"backfill_notes/run_{run}")
    _note(fact_races(), f"{notes}_races")

    def bronze_step(feed):
        def step():
            path = store.path("bronze", f"{feed}_history")
            rows = _pending_rows(spark, landing_root, feed, pending, data_source)
            held = {r[0] for r in history(feed).where(F.col("file_date").isin(pending)).select("file_date")
                    .distinct().collect()}
            _write_or_merge_partitions(spark, rows, path, HISTORY)
            if held:
                sent = {r[0] for r in rows.select("file_date").distinct().collect()}
                clear_partitions(spark, path, _history_ddl(feed), HISTORY, sorted(held - sent))
        return step

    run_concurrently([bronze_step(feed) for feed in RACING_FEED_NAMES])
    touched = _note(fact_races(), f"{notes}_races")

    before = {f: _stored(spark, store.path("silver", f), R.SILVER_DDL[f], SILVER_LAYOUTS[f]) for f in DIMENSIONS}
    staged = {f: store.scratch(f"backfill_{f}") for f in DIMENSIONS}
    run_concurrently([lambda f=f: write_overwrite(R.SILVER_BUILDERS[f](history(f)), staged[f]) for f in DIMENSIONS])
    after = {f: read_table(spark, staged[f], R.SILVER_DDL[f]) for f in DIMENSIONS}
    results = touched.where("feed = 'results'").select(F.col("raceId").alias("race_id"))
    races = affected_races(before, after, history("results"), results)
    seasons = _note(seasons_of(races, before["races"], after["races"]), f"{notes}_seasons")

    def fact_step(feed):
        def step():
            layout, path = SILVER_LAYOUTS[feed], store.path("silver", feed)
            bucket = F.pmod(F.coalesce(F.col("raceId"), F.lit(0)), F.lit(layout.buckets))
            buckets = touched.where(F.col("feed") == feed).select(bucket.alias(layout.partition_column)).distinct()
            own = history(feed).join(buckets, bucket == buckets[layout.partition_column], "left_semi")
            replace_partitions(R.SILVER_BUILDERS[feed](own), buckets, path, R.SILVER_DDL[feed], layout,
                               store.scratch(f"backfill_{feed}"))
        return step

    run_concurrently([lambda f=f: write_overwrite(after[f], store.path("silver", f), SILVER_LAYOUTS[f])
                      for f in DIMENSIONS] + [fact_step(f) for f in FACTS])
    silver = {feed: read_table(spark, store.path("silver", feed), R.SILVER_DDL[feed], SILVER_LAYOUTS[feed])
              for feed in RACING_FEED_NAMES}

    def publish(name: str, rows: DataFrame, ddl: str) -> DataFrame:
        path = store.path("gold", name)
        replace_partitions(rows, seasons, path, ddl, BY_SEASON, store.scratch(f"backfill_{name}"))
        return read_table(spark, path, ddl, BY_SEASON).join(seasons, "race_year", "left_semi")

    rr = publish("race_results", R.race_results(
        silver["results"], silver["races"].join(seasons, "race_year", "left_semi"), silver["circuits"],
        silver["drivers"], silver["constructors"]), R.RACE_RESULTS_DDL)
    run_concurrently([
        lambda: publish("driver_standings", R.driver_standings(rr), R.DRIVER_STANDINGS_DDL),
        lambda: publish("constructor_standings", R.constructor_standings(rr), R.CONSTRUCTOR_STANDINGS_DDL),
    ])


def batch_volumes(spark: SparkSession, store: TableStore) -> DataFrame:
    """Rows per (file_date, feed) held in the bronze history tables."""
    parts = []
    for feed in RACING_FEED_NAMES:
        path = store.path("bronze", f"{feed}_history")
        if not table_exists(spark, path):
            continue
        hist = read_table(spark, path, _history_ddl(feed), HISTORY)
        parts.append(hist.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
                     .select("file_date", F.lit(feed).alias("feed"), "rows"))
    if not parts:
        return spark.createDataFrame([], "file_date STRING, feed STRING, rows BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_landing_feed(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Every batch of one feed from the landing area, with ``file_date`` from the folder name."""
    spec = RACING_FEEDS[feed]
    pattern = f"{landing_root.rstrip('/')}/*/{spec.file}"
    df = read_files(spark, pattern, spec.format, spec.schema, spec.options)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9][^/]*)/" + spec.file.replace(".", r"\."), 1)
    return df.withColumn("file_date", folder)

