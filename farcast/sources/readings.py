"""The observation table: cleaning values, rejecting unusable rows, typed loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.dates import is_baseline_day
from farcast.functions.values import is_missing_value, value_num
from farcast.operators.joins import join_dimension
from farcast.settings import DEFAULT_SETTINGS, ReportSettings


def with_value_num(readings: DataFrame) -> DataFrame:
    return readings.withColumn("value_num", value_num(F.col("value")))


def clean_readings(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """seq, value_num and is_missing for every reading."""
    num = value_num(F.col("value"))
    return readings.select(
        "seq",
        num.alias("value_num"),
        (num.isNull() | is_missing_value(num, settings)).alias("is_missing"),
    )


def observations_on_date(readings: DataFrame, day_key: str) -> DataFrame:
    """Readings whose rec_date equals the key as text; the filter reaches the Parquet scan."""
    return readings.where(F.col("rec_date") == F.lit(day_key))


def _with_known_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    known = stations.select("stn_id").distinct().withColumn("known_station", F.lit(True))
    return join_dimension(readings, known, "stn_id", "left")


def with_rejection(
    readings: DataFrame, stations: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Readings with value_num and the first reason that makes the row unusable (or null)."""
    num = F.col("value_num")
    reason = (
        F.when(F.col("element").isNull(), F.lit("null_element"))
        .when(~is_baseline_day(F.col("rec_date"), settings), F.lit("bad_date"))
        .when(num.isNull(), F.lit("bad_value"))
        .when(is_missing_value(num, settings), F.lit("missing"))
        .when(F.col("known_station").isNull(), F.lit("unknown_station"))
    )
    checked = _with_known_station(with_value_num(readings), stations)
    return checked.withColumn("reason", reason).drop("known_station")


def invalid_readings(
    readings: DataFrame, stations: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """seq, stn_id and reason for every reading that fails a check."""
    return (
        with_rejection(readings, stations, settings)
        .where(F.col("reason").isNotNull())
        .select("seq", "stn_id", "reason")
    )


def typed_readings(checked: DataFrame) -> DataFrame:
    """Rows that passed every check, with a date and a numeric value."""
    return checked.where(F.col("reason").isNull()).select(
        "seq",
        "stn_id",
        F.to_date("rec_date", "yyyyMMdd").alias("rec_date"),
        "element",
        F.col("value_num").alias("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
    )
