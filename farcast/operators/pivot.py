"""Place-level element values: the station-level first readings folded over each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.values import null_if_missing
from farcast.operators.first import element_columns, station_day_first
from farcast.settings import DEFAULT_SETTINGS, ReportSettings

ELEMENT_VALUES = tuple(e.lower() for e in DEFAULT_SETTINGS.elements)


def fold_to_places(
    station_first: DataFrame, matches: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per (place, rec_date): each element's value with the lowest order over the place's stations.

    station_first holds one row per station-day with <element>_value and <element>_order
    columns. Places that share a station name have the same stations, so each name is folded
    once and only its finished days are repeated for its places. Missing markers become
    null only after the choice, so a chosen -999 is never replaced by a later reading.
    """
    joined = station_first.join(matches.select("name", "stn_id").distinct(), "stn_id")
    aggs = []
    for e in settings.elements:
        v, o = f"{e.lower()}_value", f"{e.lower()}_order"
        aggs.append(F.min_by(F.col(v), F.col(o)).alias(v))
    folded = joined.groupBy("name", "rec_date").agg(*aggs)
    return folded.join(matches.select("place", "name").distinct(), "name").select(
        "place",
        "rec_date",
        *[
            null_if_missing(F.col(f"{e.lower()}_value"), settings).alias(e.lower())
            for e in settings.elements
        ],
    )


def place_elements(
    readings: DataFrame, matches: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per (place, rec_date) with any usable report reading: the six values, -999 as null.

    The lowest-seq usable reading across all of the place's stations wins.
    """
    return fold_to_places(station_day_first(readings, settings), matches, settings)


def merged_station_first(merged: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Station-day element columns from a merged table with one value per key.

    The order is the station id, so among a place's stations the smallest id wins.
    """
    rows = merged.where(F.col("element").isin(*settings.elements)).select(
        "stn_id", "rec_date", "element", "value", F.col("stn_id").alias("station_order")
    )
    return element_columns(rows, ("stn_id", "rec_date"), "station_order", settings)


def pivot_elements(
    readings: DataFrame, matches: DataFrame, day_key: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each observed place's six element values for one baseline day."""
    day = readings.where(F.col("rec_date") == F.lit(day_key))
    return place_elements(day, matches, settings).drop("rec_date")


def keep_unobserved_places(
    places: DataFrame, pivoted: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every place with its element values where readings exist and nulls otherwise.

    Both sides are per place; adaptive execution picks the join strategy from the sizes it
    measures at run time, without computing the readings side twice for a count.
    """
    values = [e.lower() for e in settings.elements]
    return places.select("place").join(pivoted, "place", "left").select("place", *values)
