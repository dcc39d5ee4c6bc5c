"""Report requests as a stream: answer each request exactly once across restarts.

The place-day values are materialised once when the stream starts; every micro-batch of
requests is then a small job joining the requests to places and to those values. Each
batch writes its answers and quarantines into partitions keyed by the batch id, replacing
them if the batch is replayed, so output is exactly once even though foreachBatch may run
a batch twice after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farcast.plans import report as rp
from farcast.plans.many_dates import (
    ANSWER_SCHEMA,
    REQUEST_COLUMNS,
    materialise_place_days,
    requested_report_frame,
)
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.streaming.feed_stream import read_parquet_stream, table_files
from farcast.workspace import new_run_dir

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, report_date string, place string"


def start_request_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering request files landing in folder, with outputs below root."""
    inputs = rp.load_inputs(spark, data_dir)
    values = materialise_place_days(spark, inputs, f"{root}/place_days", settings)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        frame, quarantine = requested_report_frame(inputs, batch, values, settings)
        rows = frame.select(*REQUEST_COLUMNS, "pressure_ok").withColumn("batch", F.lit(batch_id))
        sinks.replace_partitions(rows, f"{root}/answers", "batch")
        sinks.replace_partitions(
            quarantine.withColumn("batch", F.lit(batch_id)), f"{root}/request_quarantine", "batch"
        )

    writer = (
        read_parquet_stream(spark, REQUEST_SCHEMA, folder, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_answers(spark: SparkSession, root: str) -> DataFrame:
    schema = ANSWER_SCHEMA + ", batch bigint"
    return spark.read.schema(schema).parquet(f"{root}/answers").where("pressure_ok").select(*REQUEST_COLUMNS)


def run_stream_report_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Answer the request table as a stream, to its end; return the answers table."""
    root = out_dir or new_run_dir(spark, "request-stream")
    query = start_request_stream(spark, data_dir, table_files(data_dir, "report_requests"), root, settings)
    query.awaitTermination()
    return read_stream_answers(spark, root)
