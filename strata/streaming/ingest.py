"""Incremental loads with Structured Streaming.

A file stream lists its input folder on each trigger and reads only files
it has not recorded in its checkpoint, so a stopped job restarts from its
saved progress and never loads a file twice. Appends go to a Parquet file
sink, whose own commit log makes each micro-batch's output appear exactly
once even when a batch is retried after an executor or driver loss.

Running aggregations (windowed ride counts, laps led) keep their state in
the checkpoint as well; each trigger rewrites the full current result, so
the published table is always the aggregate over every input seen so far,
however late or out of order a row arrived.

All entry points run with ``trigger(availableNow=True)``: process what has
landed, then stop. Scheduling them repeatedly gives a continuous feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import session_conf
from strata.sources.feeds import RACING_FEEDS

# Keeps a stream's state on the executors' disks. By default it must fit into their heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _await(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def landing_file_stream(spark: SparkSession, landing_root: str, feed: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one racing feed's newly landed files, every batch folder.

    ``file_date`` comes from the batch folder each file sits in.
    """
    spec = RACING_FEEDS[feed]
    reader = spark.readStream.format(spec.format).schema(spec.schema).options(**spec.options)
    if spec.format == "csv":
        reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(f"{landing_root.rstrip('/')}/*/{spec.file}")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9][^/]*)/" + spec.file.replace(".", r"\.")
                              + r"(/|$)", 1)
    return stream.withColumn("file_date", folder)


def files_per_step(files: DataFrame, steps: int) -> int:
    """Files to read per trigger so that those behind ``files`` take ``steps`` triggers at most.

    Each trigger saves its progress and may rewrite a whole result, so with a
    fixed number of files per trigger that cost would grow with every file.
    """
    return max(1, -(-len(files.inputFiles()) // steps))


def append_stream(stream: DataFrame, target: str, checkpoint: str, name: str | None = None) -> None:
    """Append every new row of ``stream`` to a Parquet table, exactly once per input file."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    _await(writer.start(target))


def publish_running_aggregate(aggregate: DataFrame, target: str, checkpoint: str,
                              name: str | None = None, state_on_disk: bool = False) -> None:
    """Keep ``target`` equal to the full current result of a streaming aggregate.

    Runs in complete mode; each micro-batch replaces the table's contents
    with the whole result, so a retried batch rewrites the same rows.
    ``state_on_disk`` is for state that grows with the rows, such as all ids
    seen so far; a stream that already has a checkpoint keeps its kind.
    """
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    with session_conf(aggregate.sparkSession, STATE_ON_DISK if state_on_disk else {}):
        query = writer.start()
    _await(query)


def file_stream(spark: SparkSession, path: str, fmt: str, schema: str,
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A stream of the files arriving in one folder."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_rides_stream(trips: DataFrame) -> DataFrame:
    """Rides of a trip stream: one row per ``ride_id``, every NULL-id row kept.

    The seen ride ids live in the stream's state, so a copy arriving in a
    later file, however late, is still recognised.
    """
    keyed = trips.where(F.col("ride_id").isNotNull()).dropDuplicates(["ride_id"])
    return keyed.unionByName(trips.where(F.col("ride_id").isNull()))


def windowed_ride_counts(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Rides per start station in UTC-aligned windows of ``minutes``."""
    rides = distinct_rides_stream(trips)
    win = F.window("started_at", f"{minutes} minutes")
    return rides.groupBy(win.alias("w"), "start_station_id").agg(F.count(F.lit(1)).alias("rides"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Distinct laps at position 1 and the last such lap, per race and driver."""
    leading = lap_times.where(F.col("position") == 1).dropDuplicates(["raceId", "driverId", "lap"])
    return leading.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps_led"), F.max("lap").alias("last_lap_led"))


def stream_landing_files(spark: SparkSession, landing_root: str, feed: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Append the feed's files not loaded before, from every batch folder, to ``target``."""
    append_stream(landing_file_stream(spark, landing_root, feed, max_files_per_trigger), target, checkpoint,
                  name=f"{feed}_landing")


def process_batches(stream: DataFrame, step, checkpoint: str, name: str | None = None) -> None:
    """Call ``step(rows, batch_id)`` for each micro-batch that has landed.

    A batch whose step did not finish is given again with the same id after a
    restart, so steps must end the same when repeated.
    """
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    _await(writer.start())
