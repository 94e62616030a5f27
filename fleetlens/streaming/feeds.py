"""Structured Streaming versions of the consumption and speeding feeds.

Both streams apply the same row-wise cleaning as the batch jobs, so a row
gives the same result whichever way it arrives.

* ``telemetry_stream_monthly`` keeps per-unit monthly litres and km current
  as export files land. The state is keyed by (unit, month) and has no
  watermark: rows that land weeks after their reading still count, and the
  state is bounded by the number of units times months. Each micro-batch
  publishes the whole current result as a new complete load of the output
  table, so a restart re-runs the interrupted batch without double counting.
* ``speeding_stream_events`` is stateless and appends cleaned events to a
  Parquet table through Spark's file sink, whose commit log makes the
  appends exactly-once across restarts.

Checkpoints live under the session's shared checkpoint folder, one per
source folder, so rerunning a stream resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start
from fleetlens.functions.numeric import exact_sum, ratio_l100
from fleetlens.sources import ingest as I
from fleetlens.sources.feeds import RAW_SCHEMAS, feed_path
from fleetlens.sources.store import TableStore, shared_folder

STATE_VERSION = "v2"


def _stream_home(spark: SparkSession, source: str, name: str) -> str:
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/fleetlens/streams/{tag}/{name}/{STATE_VERSION}"


def read_stream(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a feed's Parquet files from ``source`` (a file or a folder of files).

    Files count whatever their age: Spark would otherwise skip those a week older than the
    newest. The stream's list of files seen therefore grows with the landing folder.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[feed]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        # A feed kept as one file: stream its folder, restricted to that file's name.
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def monthly_state(readings: DataFrame) -> DataFrame:
    """Running per-(unit, month) counts and sums of cleaned readings with a unit and a date.

    Sums are exact, so the totals are identical however the rows arrive.
    """
    rows = readings.filter(F.col("unit").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("unit", month_start(F.col("ts")).alias("month")).agg(
        F.count("*").alias("readings"), exact_sum(F.col("litres")).alias("litres"), exact_sum(F.col("km")).alias("km")
    )


def with_ratio(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "unit", "month", F.col("readings").cast("long").alias("readings"), "litres", "km",
        ratio_l100(F.col("litres"), F.col("km")).alias("l100"),
    )


def _trigger(writer, every: str | None):
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def start_telemetry_monthly(
    spark: SparkSession, source: str, home: str, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Start the monthly telemetry stream; ``every`` (e.g. ``"1 minute"``) keeps it running.

    Without ``every`` the query processes what is available and stops.
    """
    store = TableStore(spark, f"{home}/tables")
    stream = I.clean_telemetry(read_stream(spark, source, "fuel_readings", files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write("telemetry_monthly", batch)

    writer = monthly_state(stream).writeStream.outputMode("complete").option("checkpointLocation", f"{home}/checkpoint")
    return _trigger(writer.foreachBatch(publish), every).start()


def read_telemetry_monthly(spark: SparkSession, home: str) -> DataFrame:
    """The current monthly table published by the stream under ``home``."""
    store = TableStore(spark, f"{home}/tables")
    if store.latest("telemetry_monthly") is None:
        empty = spark.createDataFrame([], "unit string, month date, readings bigint, litres double, km double")
        return with_ratio(empty)
    return with_ratio(store.read("telemetry_monthly"))


def run_telemetry_monthly(spark: SparkSession, source: str, home: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file available under ``source`` and return the current monthly table."""
    start_telemetry_monthly(spark, source, home, files_per_batch).awaitTermination()
    return read_telemetry_monthly(spark, home)


def start_speeding_events(
    spark: SparkSession, source: str, home: str, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Start the speeding append stream; ``every`` keeps it running, otherwise it catches up and stops."""
    stream = I.clean_speed_events(read_stream(spark, source, "speed_alerts", files_per_batch))
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{home}/table")
        .option("checkpointLocation", f"{home}/checkpoint")
    )
    return _trigger(writer, every).start()


def run_speeding_events(spark: SparkSession, source: str, home: str, files_per_batch: int | None = None) -> DataFrame:
    """Append the cleaned events of every file available under ``source``; return the table."""
    start_speeding_events(spark, source, home, files_per_batch).awaitTermination()
    schema = I.clean_speed_events(read_stream(spark, source, "speed_alerts")).schema
    return spark.read.schema(schema).parquet(f"{home}/table")


def telemetry_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit monthly readings, litres, km and ratio, kept current by a stream of exports."""
    source = feed_path(root, "fuel_readings")
    return run_telemetry_monthly(spark, source, _stream_home(spark, source, "telemetry_monthly"))


def speeding_stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Speeding events appended by a stream of vendor alerts, exactly once per alert."""
    source = feed_path(root, "speed_alerts")
    return run_speeding_events(spark, source, _stream_home(spark, source, "speeding_events"))
