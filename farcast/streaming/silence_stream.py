"""Stations that stop delivering, watched while the feed streams in.

Deliveries of a station that follow each other closely enough form a run; what lies between two
runs is a silence. Runs are all that has to be kept: a delivery joins the runs near it, or stands
alone between them, whatever order files arrive in and however often. A late file thus closes,
splits or removes silences listed before.

Two folders hold the runs in turn. A batch reads those of the batch before and writes the other,
so a batch that stops halfway is repeated from unharmed data, and storage doesn't grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.sources.feed import classify_feed_rows, scan_observations
from farcast.streaming.feed_stream import FEED_SCHEMA, read_parquet_stream, table_files
from farcast.workspace import new_run_dir

RUN_SCHEMA = "stn_id string, first timestamp, last timestamp, batch bigint"
DAY = 86_400_000_000


def longer_than(days: int, start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > F.lit(days * DAY)


def deliveries(feed: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """stn_id, first and last for each time at which a station delivered a valid line.

    A row without a station holds the latest arrival of any line, valid or not.
    """
    valid = classify_feed_rows(scan_observations(feed), settings).where("reason is null")
    latest = feed.agg(F.max("arrived_at").alias("last")).where("last is not null")
    return valid.select("stn_id", F.col("arrived_at").alias("first"), F.col("arrived_at").alias("last")).distinct().unionByName(
        latest.select(F.lit(None).cast("string").alias("stn_id"), F.col("last").alias("first"), "last")
    )


def merged_runs(runs: DataFrame, days: int) -> DataFrame:
    """Runs of the same station that are at most `days` apart, made one."""
    in_time = Window.partitionBy("stn_id").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(longer_than(days, before, F.col("first")), F.lit(True))
    numbered = runs.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(in_time))
    return numbered.groupBy("stn_id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def read_runs(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The runs after a batch, by default after the last one that was finished."""
    slots = (0, 1) if batch is None else (batch % 2,)
    found = [sinks.read_parquet_if_exists(spark, f"{root}/runs/{slot}") for slot in slots]
    newest, chosen = -1, spark.createDataFrame([], RUN_SCHEMA)
    for runs in found:
        first = runs.select("batch").first() if runs is not None else None
        if first and first["batch"] > newest:
            newest, chosen = first["batch"], runs
    return chosen


def silences(runs: DataFrame, days: int = 30) -> DataFrame:
    """One row per silence of more than `days` days between two deliveries of a station.

    resumed_at is null while a silence is open: the station's last delivery lies that far
    before the latest arrival of any line.
    """
    now = F.lit(runs.agg(F.max("last")).first()[0])
    resumed = F.lead("first").over(Window.partitionBy("stn_id").orderBy("first"))
    gaps = runs.where("stn_id is not null").select("stn_id", F.col("last").alias("silent_from"), resumed.alias("resumed_at"))
    until = F.coalesce("resumed_at", now)
    whole_days = F.floor((F.unix_micros(until) - F.unix_micros("silent_from")) / DAY).cast("int")
    return gaps.where(longer_than(days, F.col("silent_from"), until)).withColumn("silent_days", whole_days)


def read_silences(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The silences known so far; may be called while the stream runs."""
    return silences(read_runs(spark, root), days)


def start_silence_stream(
    spark: SparkSession, folder: str, root: str, days: int = 30, settings: ReportSettings = DEFAULT_SETTINGS,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start watching the feed files in folder; a restart with the same root goes on.

    available_now takes what is there and stops; otherwise the query keeps running.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        known = read_runs(spark, root, batch_id - 1) if batch_id else spark.createDataFrame([], RUN_SCHEMA)
        runs = merged_runs(known.drop("batch").unionByName(deliveries(batch, settings)), days)
        sinks.replace_table(runs.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/runs/{batch_id % 2}")

    stream = read_parquet_stream(spark, FEED_SCHEMA, folder, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_station_silence_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 30) -> DataFrame:
    """Watch the delivered feed to its end and list every silence of more than `days` days."""
    root = out_dir or new_run_dir(spark, "silences")
    start_silence_stream(spark, table_files(data_dir, "reading_feed"), root, days).awaitTermination()
    return read_silences(spark, root, days)
