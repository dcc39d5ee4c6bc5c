"""The fixed-width station catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.text import decimal_or_null

# Character positions (1-based, inclusive) of the catalogue's fields.
ID_CHARS = (1, 11)
LATITUDE_CHARS = (13, 20)
LONGITUDE_CHARS = (22, 30)
ELEVATION_CHARS = (32, 37)
NAME_CHARS = (42, 71)
UNKNOWN_ELEVATION = -999.9


def _chars(line, span):
    first, last = span
    return F.substring(line, first, last - first + 1)


def scan_stations(catalog: DataFrame) -> DataFrame:
    """One row per catalogue line: line_no, stn_id, name, latitude, longitude, elevation.

    Positions count characters. Spark's substring returns whatever part of a short line
    exists, so a line cut before the name gives an empty name rather than an error.
    """
    line = F.col("line")
    elevation = decimal_or_null(_chars(line, ELEVATION_CHARS))
    return catalog.select(
        "line_no",
        F.trim(_chars(line, ID_CHARS)).alias("stn_id"),
        F.trim(_chars(line, NAME_CHARS)).alias("name"),
        decimal_or_null(_chars(line, LATITUDE_CHARS)).alias("latitude"),
        decimal_or_null(_chars(line, LONGITUDE_CHARS)).alias("longitude"),
        F.when(elevation != F.lit(UNKNOWN_ELEVATION), elevation).alias("elevation"),
    )
