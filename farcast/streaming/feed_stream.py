"""The reading feed as a stream: keep the merged readings table current.

Each micro-batch goes through the same idempotent upsert as batch ingestion, so a batch
that is replayed after a failure, or files that arrive twice, change nothing. Structured
Streaming's checkpoint records which source files were consumed; a restart with the same
checkpoint resumes after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farcast import tables
from farcast.plans.feed import FeedStore, classified_lines, lateness_daily, LINE_SCHEMA
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.workspace import new_run_dir

FEED_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def table_files(data_dir: str, name: str) -> str:
    """A path pattern for a table's file, or for all files of a table stored as a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_parquet_stream(
    spark: SparkSession,
    schema: str,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files landing in folder or its subfolders, optionally only those matching a glob."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_feed_stream(
    spark: SparkSession,
    readings: DataFrame,
    folder: str,
    root: str,
    checkpoint: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start consuming feed files into the store at root.

    available_now processes what is there and stops; otherwise the query keeps running
    and picks up new files as they land. The first batch creates the merged table from
    the readings and its own lines in one write; later batches upsert into it.
    """
    store = FeedStore(spark, root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(classified_lines(batch, settings), readings, settings)

    writer = (
        read_parquet_stream(spark, FEED_SCHEMA, folder, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_reading_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Consume the delivered feed as a stream to its end; return the merged table."""
    root = out_dir or new_run_dir(spark, "feed-stream")
    query = start_feed_stream(
        spark,
        tables.readings(spark, data_dir),
        table_files(data_dir, "reading_feed"),
        root,
        f"{root}/checkpoint",
        settings,
    )
    query.awaitTermination()
    store = FeedStore(spark, root)
    if store.layout()[1] is None:  # nothing was delivered
        store.apply(spark.createDataFrame([], LINE_SCHEMA), tables.readings(spark, data_dir), settings)
    return store.merged()


def run_feed_lateness_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Daily feed health from the lines of the feed, read as a stream.

    Each delivered line is kept once in lines/ (by arrival day), so the statistics of a day
    are the same however the files were grouped into batches or how often they came.
    """
    root = out_dir or new_run_dir(spark, "feed-lateness")
    store = FeedStore(spark, root)

    def record_batch(batch: DataFrame, batch_id: int) -> None:
        store.record_lines(classified_lines(batch, settings))

    stream = read_parquet_stream(spark, FEED_SCHEMA, table_files(data_dir, "reading_feed"))
    writer = stream.writeStream.foreachBatch(record_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{root}/lines")
    return lateness_daily(lines).select("arrival_day", "lines", "invalid", "late", "max_lag_days")
