"""Readers for the raw input tables, stored as Parquet under one folder.

Each reader selects the columns the jobs use, so Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = (
    "seq", "stn_id", "rec_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation lines split into fields: seq, stn_id, rec_date, element, value, flags."""
    return read_table(spark, data_dir, "readings").select(*READINGS_COLUMNS)


def reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late observation files as delivered: file_name, line_no, arrived_at, line."""
    return read_table(spark, data_dir, "reading_feed").select(
        "file_name", "line_no", "arrived_at", "line"
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width station catalogue lines: line_no, line."""
    return read_table(spark, data_dir, "station_catalog").select("line_no", "line")


def place_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place list CSV lines: line_no, line."""
    return read_table(spark, data_dir, "place_list").select("line_no", "line")


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests: request_id, requested_at, report_date text, place."""
    return read_table(spark, data_dir, "report_requests").select(
        "request_id", "requested_at", "report_date", "place"
    )
