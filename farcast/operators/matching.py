"""Matching places to catalogue stations, by name and by distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farcast.operators.joins import join_dimension
from farcast.settings import DEFAULT_SETTINGS, ReportSettings


def loosely_written(name: Column) -> Column:
    """A name without white space at both ends and in upper case."""
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", ""))


def place_stations(places: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (place, stn_id) whose catalogue name equals the place's station name exactly.

    places holds one row per place (its first line); matching is many-to-many, case-
    sensitive and untrimmed on the place side.
    """
    names = stations.select("stn_id", "name").distinct()
    return places.select("place", "name").join(names, "name").select("place", "name", "stn_id")


def place_observations(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Each reading of a matched station, once per place that the station serves."""
    pairs = matches.select("place", "stn_id").distinct()
    joined = join_dimension(readings, pairs, "stn_id")
    return joined.select("place", "seq", "stn_id", "element", "value")


def select_readings(
    observations: DataFrame, place: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One place's readings of the report elements, values still text."""
    return observations.where(
        (F.col("place") == F.lit(place)) & F.col("element").isin(*settings.elements)
    ).select("place", "seq", "element", "value")


def unmatched_places(places: DataFrame, stations: DataFrame, matches: DataFrame) -> DataFrame:
    """Places whose station name matches no catalogue name, and whether a near match exists.

    near_name is true when a catalogue name equals the place's name after trimming blanks
    and ignoring case, so the mismatch is only a matter of writing.
    """
    loose = stations.select(loosely_written(F.col("name")).alias("loose")).distinct()
    loose = loose.withColumn("near_name", F.lit(True))
    matched = matches.select("place").distinct()
    unmatched = places.select("place", "name").join(matched, "place", "left_anti")
    return (
        unmatched.withColumn("loose", loosely_written(F.col("name")))
        .join(loose, "loose", "left")
        .select("place", "name", F.coalesce("near_name", F.lit(False)).alias("near_name"))
    )


def suggest_names(unmatched: DataFrame, stations: DataFrame) -> DataFrame:
    """For each unmatched place with a name, the catalogue name the fewest edits away.

    Names are compared loosely written; an edit inserts, deletes or replaces one character, and
    equally close names go by their order as text. No name is too far.

    Each edit changes a name's length by one at most and touches one of its pieces. Names at
    most `limit` edits apart therefore share one of limit + 1 equal pieces of the catalogue
    name, shifted by no more than limit places. Only such names are compared. The limit starts
    at one edit and doubles for the names still without a match, which are then few. Once the
    limit reaches the length of a catalogue name, it has an empty piece, which every name shares.
    """
    known = stations.where("name != ''").groupBy(loosely_written(F.col("name")).alias("plain")).agg(F.min("name").alias("suggestion")).checkpoint()
    places = unmatched.select("place", "name", loosely_written(F.col("name")).alias("wanted")).where("wanted != ''").checkpoint()
    pending, settled, limit = places.select("wanted").distinct(), [], 1
    while not known.isEmpty() and not pending.isEmpty():
        n = limit + 1
        pieces = known.select("*", F.explode(F.expr(f"""transform(sequence(0, {limit}), i -> struct(i as number,
            length(plain) as size, substring(plain, int(length(plain) * i div {n}) + 1, int(length(plain) * (i + 1) div {n}) - int(length(plain) * i div {n})) as piece))""")).alias("p"))
        length = F.length("wanted")
        sized = pending.withColumn("size", F.explode(F.sequence(F.greatest(F.lit(0), length - limit), length + limit)))
        parts = sized.select("wanted", "size", F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("number"))
        start, end = (F.expr(f"int(size * (number + {k}) div {n})") for k in (0, 1))
        parts = parts.select("*", start.alias("start"), (end - start).alias("width"))
        shifts = F.sequence(F.greatest(F.lit(0), F.col("start") - limit), F.greatest(F.lit(0), F.least(F.col("start") + limit, F.length("wanted") - F.col("width"))))
        parts = parts.withColumn("at", F.explode(F.when(F.col("width") > 0, shifts).otherwise(F.array(F.lit(0)))))
        parts = parts.select("wanted", "size", "number", F.expr("substring(wanted, at + 1, width)").alias("piece")).distinct()
        met = parts.join(pieces.select("plain", "suggestion", "p.*"), ["size", "number", "piece"]).select("wanted", "plain", "suggestion").distinct()
        edits = F.levenshtein("wanted", "plain")
        best = met.select("wanted", F.struct(edits.alias("edits"), "suggestion").alias("closest")).where(F.col("closest.edits") <= limit)
        best = best.groupBy("wanted").agg(F.min("closest").alias("closest")).checkpoint()
        settled.append(best)
        pending = pending.join(best, "wanted", "left_anti").checkpoint()
        limit *= 2
    found = reduce(DataFrame.unionByName, settled) if settled else places.selectExpr("wanted", "named_struct('edits', 0, 'suggestion', '') as closest").limit(0)
    return places.join(found, "wanted").select("place", "name", "closest.suggestion", "closest.edits")
