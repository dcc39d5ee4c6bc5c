"""The first usable reading of each station, day and element, and its wide form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.values import is_missing_value, null_if_missing, value_num
from farcast.settings import DEFAULT_SETTINGS, ReportSettings

KEY = ("stn_id", "rec_date", "element")


def first_reading(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (stn_id, rec_date, element) with a usable value: the lowest-seq one.

    Unusable rows still count in n_rows. A chosen -999 stays chosen and is flagged missing,
    so a later reading never replaces it. The value is cast to a number before grouping
    and the ordering is a long, which keeps this a hash aggregation with a map-side
    partial step: a station that repeats one key many times is reduced before the shuffle.
    """
    num = value_num(F.col("value"))
    usable_seq = F.when(num.isNotNull(), F.col("seq"))
    grouped = (
        readings.where(F.col("element").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.min(usable_seq).alias("seq"),
            F.min_by(num, usable_seq).alias("value"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("seq").isNotNull())
    )
    return grouped.select(
        *KEY, "seq", "value", is_missing_value(F.col("value"), settings).alias("missing"), "n_rows"
    )


def report_element_readings(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Usable readings of the report elements: stn_id, rec_date, element, seq, value."""
    num = value_num(F.col("value"))
    return (
        readings.where(F.col("element").isin(*settings.elements))
        .select("stn_id", "rec_date", "element", "seq", num.alias("value"))
        .where(F.col("value").isNotNull())
    )


def element_columns(element_rows: DataFrame, keys, order: str, settings: ReportSettings = DEFAULT_SETTINGS):
    """Per key, each report element's value with the lowest order, and that order.

    Columns are named <element>_value and <element>_order. One conditional aggregate per
    element pivots in the same aggregation, without the extra shuffle of a pivot().
    """
    aggs = []
    for e in settings.elements:
        order_e = F.when(F.col("element") == e, F.col(order))
        aggs.append(F.min_by(F.col("value"), order_e).alias(f"{e.lower()}_value"))
        aggs.append(F.min(order_e).alias(f"{e.lower()}_order"))
    return element_rows.groupBy(*keys).agg(*aggs)


def station_day_first(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (stn_id, rec_date): each element's first usable value and its seq, -999 kept."""
    return element_columns(
        report_element_readings(readings, settings), ("stn_id", "rec_date"), "seq", settings
    )


def station_day_wide(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per station-day with any report element: the six first values, -999 as null."""
    first = station_day_first(readings, settings)
    return first.select(
        "stn_id",
        "rec_date",
        *[
            null_if_missing(F.col(f"{e.lower()}_value"), settings).alias(e.lower())
            for e in settings.elements
        ],
    )
