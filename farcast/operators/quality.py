"""Data-quality views over the catalogue, the place list and the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.values import value_num


def catalog_conflicts(stations: DataFrame) -> DataFrame:
    """Ids listed under several names, and non-empty names shared by several ids.

    kind id: key_value is the id, n its distinct names; kind name: key_value is the name,
    n its distinct ids. lines counts the catalogue lines of the id or name.
    """
    by_id = (
        stations.groupBy("stn_id")
        .agg(F.countDistinct("name").alias("n"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("n") >= 2)
        .select(F.lit("id").alias("kind"), F.col("stn_id").alias("key_value"), "n", "lines")
    )
    by_name = (
        stations.where(F.col("name") != "")
        .groupBy("name")
        .agg(F.countDistinct("stn_id").alias("n"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("n") >= 2)
        .select(F.lit("name").alias("kind"), F.col("name").alias("key_value"), "n", "lines")
    )
    return by_id.unionByName(by_name)


def place_duplicates(places: DataFrame) -> DataFrame:
    """Places on two or more lines, the line that wins, and whether the lines disagree.

    Values are compared null-safely by counting distinct (name, latitude, longitude,
    elevation) structs, where a null field is a value like any other.
    """
    described = F.struct("name", "latitude", "longitude", "elevation")
    return (
        places.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.countDistinct(F.to_json(described)).alias("variants"),
        )
        .where(F.col("n_lines") >= 2)
        .select("place", "n_lines", "first_line_no", (F.col("variants") > 1).alias("differing"))
    )


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """Station-day-element keys with two or more distinct usable values, and the one in use.

    Values are first reduced to distinct (key, value) pairs, so a station that repeats a
    key many times sends one row per distinct value through the second aggregation. The
    value in use is the first usable one by seq.
    """
    key = ["stn_id", "rec_date", "element"]
    num = value_num(F.col("value"))
    rows = readings.where(F.col("element").isNotNull()).select(*key, "seq", num.alias("v"))
    per_value = rows.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("c"), F.min("seq").alias("seq"))
    per_key = per_value.groupBy(*key).agg(
        F.sum("c").alias("n_rows"),
        F.count("v").alias("n_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.min_by("v", F.when(F.col("v").isNotNull(), F.col("seq"))).alias("chosen_value"),
    )
    return per_key.where(F.col("n_values") >= 2)
