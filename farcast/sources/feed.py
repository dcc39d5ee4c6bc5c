"""Delivered observation files: raw lines to fields, validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farcast.functions.dates import is_baseline_day
from farcast.functions.text import (
    csv_fields,
    drop_bom,
    drop_trailing_cr,
    empty_to_null,
    field,
    strip_blanks,
)
from farcast.functions.values import value_num
from farcast.settings import DEFAULT_SETTINGS, ReportSettings

FIELDS = ("stn_id", "rec_date", "element", "value")


def scan_observations(feed: DataFrame) -> DataFrame:
    """One row per non-empty, non-header line with its first four fields as text.

    A leading byte-order mark and one trailing carriage return are removed. Quoted fields
    lose their quotes; empty or absent fields are null; extra fields are ignored. White
    space inside fields is kept. Redelivered lines give a row each time.
    """
    clean = drop_trailing_cr(drop_bom(F.col("line")))
    parts = csv_fields(clean)
    first = field(parts, 0)
    rows = feed.where((F.col("line") != "") & ~F.coalesce(first == "ID", F.lit(False)))
    return rows.select(
        "file_name",
        "line_no",
        "arrived_at",
        *[empty_to_null(field(parts, i)).alias(name) for i, name in enumerate(FIELDS)],
    )


def unique_lines(feed: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once: a redelivered file counts once."""
    return feed.dropDuplicates(["file_name", "line_no"])


def feed_reason(settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """The first reason a scanned feed row is unusable, or null when it is valid."""
    stn, day, element = (strip_blanks(F.col(c)) for c in ("stn_id", "rec_date", "element"))
    return (
        F.when(F.coalesce(stn, F.lit("")) == "", F.lit("missing_station"))
        .when(F.coalesce(day, F.lit("")) == "", F.lit("missing_date"))
        .when(F.coalesce(element, F.lit("")) == "", F.lit("missing_element"))
        .when(~is_baseline_day(day, settings), F.lit("bad_date"))
        .when(value_num(F.col("value")).isNull(), F.lit("bad_value"))
    )


def classify_feed_rows(scanned: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scanned feed rows with trimmed keys, the numeric value and the rejection reason."""
    return scanned.select(
        "file_name",
        "line_no",
        "arrived_at",
        strip_blanks(F.col("stn_id")).alias("stn_id"),
        strip_blanks(F.col("rec_date")).alias("rec_date"),
        strip_blanks(F.col("element")).alias("element"),
        value_num(F.col("value")).alias("value"),
        feed_reason(settings).alias("reason"),
    )
