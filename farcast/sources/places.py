"""The place list: fictional places, the station name each borrows, and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.text import csv_fields, decimal_or_null, drop_trailing_cr, field
from farcast.settings import PLACE_HEADER

PLACE_COLUMNS = ("name", "latitude", "longitude", "elevation")


def drop_header_lines(place_list: DataFrame) -> DataFrame:
    """Keep every line that is not exactly the header, wherever the header repeats.

    A data row whose place merely contains the word elevation is kept.
    """
    return place_list.where(drop_trailing_cr(F.col("line")) != F.lit(PLACE_HEADER)).select(
        "line_no", "line"
    )


def scan_places(place_list: DataFrame) -> DataFrame:
    """One row per data line: line_no, name, place, latitude, longitude, elevation.

    Fields are read by position whatever the header says: the third is the latitude and the
    fourth the longitude. Names are kept exactly as written; numbers are trimmed and read as
    decimals, null when empty or not a number.
    """
    parts = csv_fields(drop_trailing_cr(F.col("line")))
    return drop_header_lines(place_list).select(
        "line_no",
        field(parts, 0).alias("name"),
        field(parts, 1).alias("place"),
        decimal_or_null(field(parts, 2)).alias("latitude"),
        decimal_or_null(field(parts, 3)).alias("longitude"),
        decimal_or_null(field(parts, 4)).alias("elevation"),
    )


def report_places(places: DataFrame) -> DataFrame:
    """One row per distinct non-null place, described by its first line (lowest line_no).

    The minimum of a struct led by the unique line_no picks that line in a single
    aggregation, with partial aggregation before the shuffle.
    """
    first = F.min(F.struct("line_no", *PLACE_COLUMNS)).alias("first")
    return (
        places.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(first)
        .select("place", *[F.col(f"first.{c}").alias(c) for c in ("line_no", *PLACE_COLUMNS)])
    )
