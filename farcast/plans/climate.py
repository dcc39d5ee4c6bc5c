"""What the baseline year says about a climate: spells of weather, outlooks for each day of the
year, and stations whose climate is like that of a warmer place."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day, parse_yyyymmdd
from farcast.functions.measures import first_temperature
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from farcast.operators.first import station_day_wide
from farcast.operators.grid import spread_rows
from farcast.plans import report as rp
from farcast.plans.many_dates import VALUE_COLUMNS, baseline_day_keys, day_weather, place_day_values
from farcast.settings import DEFAULT_SETTINGS, ReportSettings


def weather_spells(readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The longest wet, dry and frost spell of each station, and how many spells it had.

    A day is wet with precipitation, dry with a measured zero, and frost with a minimum below
    zero; it may be frost beside either. A spell is a run of consecutive days of one kind, which
    a day without that measurement ends. Among equally long spells the earliest counts.
    """
    days = station_day_wide(readings, settings).where(is_baseline_day(F.col("rec_date"), settings))
    frost = (F.col("tmin") < 0) & (F.col("tmin") >= PLAUSIBLE_LOW)
    kinds = F.array(
        F.when(F.col("prcp") > 0, F.lit("wet")).when(F.col("prcp") == 0, F.lit("dry")), F.when(frost, F.lit("frost"))
    )
    days = days.select("stn_id", parse_yyyymmdd(F.col("rec_date")).alias("day"), F.explode(F.array_compact(kinds)).alias("kind"))
    # Consecutive days keep the same distance to their rank among the days of their kind.
    rank = F.row_number().over(Window.partitionBy("stn_id", "kind").orderBy("day"))
    spells = days.withColumn("start", F.date_sub("day", rank)).groupBy("stn_id", "kind", "start").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days")
    )
    longest = F.min(F.struct((-F.col("days")).alias("order"), "first_day", "last_day", "days")).alias("longest")
    return spells.groupBy("stn_id", "kind").agg(longest, F.count(F.lit(1)).alias("spells")).select(
        "stn_id", "kind", "longest.first_day", "longest.last_day", "longest.days", "spells"
    )


def run_weather_spells(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return weather_spells(tables.readings(spark, data_dir), settings)


def place_year(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """place, day_key, day_no and the six element values for every place and baseline day.

    Nulls stand where a place has no reading.
    """
    keys = F.array(*map(F.lit, baseline_day_keys(settings)))
    grid = spread_rows(inputs.places.select("place"), "place").select("place", F.posexplode(keys).alias("day_no", "day_key"))
    return grid.join(place_day_values(inputs, settings).withColumnRenamed("rec_date", "day_key"), ["place", "day_key"], "left")


def plausible(raw: Column) -> Column:
    """A raw temperature in degrees Celsius, or null beyond what a reading can be."""
    return F.when(raw.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH), raw / 10)


def place_outlook(inputs: rp.ReportInputs, around: int = 7, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each place and day of the year, the weather of the days around it.

    The window holds `around` days before and after the day and wraps around the year's end.
    Only measured days count: rain and snow shares are of those with precipitation, snowfall or
    snow depth of 0 or more; temperatures are of those with a plausible one, without warming.
    """
    weather, length = day_weather(settings=settings), len(baseline_day_keys(settings))
    measured = F.coalesce(F.greatest("prcp", "snow", "snwd") >= 0, F.lit(False))
    days = place_year(inputs, settings).select(
        "place", "day_key", "day_no", F.when(measured, weather["condition"]).alias("condition"), plausible(weather["temperature_raw"]).alias("degrees")
    )
    # Days near one end of the year stand beyond the other end once more.
    beyond = F.when(F.col("day_no") < around, F.array(F.lit(0), F.lit(length))).when(F.col("day_no") >= length - around, F.array(F.lit(0), F.lit(-length)))
    ring = days.withColumn("shift", F.explode(F.coalesce(beyond, F.array(F.lit(0)))))
    window = Window.partitionBy("place").orderBy(F.col("day_no") + F.col("shift")).rangeBetween(-around, around)

    def share(condition: str) -> Column:
        return F.count(F.when(F.col("condition") == condition, 1)).over(window) / F.nullif(F.col("measured_days"), F.lit(0))

    outlook = ring.select(
        "*", F.count("condition").over(window).cast("int").alias("measured_days"), F.count("degrees").over(window).cast("int").alias("temperature_days"),
        *(f("degrees").over(window).alias(f"{name}_temperature") for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))),
    )
    outlook = outlook.select("*", share("Rain").alias("rain_share"), share("Snow").alias("snow_share"))
    return outlook.where("shift = 0").select(
        "place", "day_key", "measured_days", "rain_share", "snow_share", "temperature_days", "mean_temperature", "min_temperature", "max_temperature"
    )


def run_place_outlook(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return place_outlook(rp.load_inputs(spark, data_dir), settings=settings)


def monthly_profiles(days: DataFrame, key: str) -> DataFrame:
    """key and months: the mean temperature of each month, for keys with all twelve.

    days has key, a day (yyyyMMdd) and the three temperature elements.
    """
    days = days.select(key, F.substring("day_key", 5, 2).cast("int").alias("month"), plausible(first_temperature(*map(F.col, VALUE_COLUMNS[:3]))).alias("degrees"))
    means = days.where("degrees is not null").groupBy(key).agg(*(F.avg(F.when(F.col("month") == m, F.col("degrees"))).alias(f"m{m}") for m in range(1, 13)))
    return means.dropna().select(key, F.array(*(f"m{m}" for m in range(1, 13))).alias("months"))


# Sides of the cubes, in degrees, that profiles are looked up in.
SIDES = [2.0**i for i in range(1, 9)]
CUBE = ["side", "c0", "c1", "c2"]
# Most stations compared at once, and the number that gives a good first guess.
PART_STATIONS, GUESS_STATIONS = 4096, 1000


def closest_in_part(wanted: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
    """months, stn_id and difference: the offered profile closest to each wanted one."""
    found = []
    if len(wanted) and len(offered):
        offered = offered.sort_values("stn_id")
        ids, theirs = offered["stn_id"].to_numpy(), np.stack(offered["months"].to_numpy())
        for start in range(0, len(wanted), 1024):
            ours = np.stack(wanted["months"].to_numpy()[start : start + 1024])
            squares = (ours**2).sum(1)[:, None] + (theirs**2).sum(1) - 2 * ours @ theirs.T
            # These sums are rounded, so all that are about the smallest are worked out again.
            i, j = np.nonzero(squares <= squares.min(1)[:, None] + 1e-6)
            difference = np.sqrt(sum((ours[i, m] - theirs[j, m]) ** 2 for m in range(12)) / 12)
            order = np.lexsort((j, difference, i))
            first = order[np.unique(i[order], return_index=True)[1]]
            found.append(pd.DataFrame({"months": list(ours[i[first]]), "stn_id": ids[j[first]], "difference": difference[first]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["months", "stn_id", "difference"], dtype=object)


def closest_profiles(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """months, stn_id and difference: for each distinct profile wanted the closest one offered.

    The difference is the root mean square over the months. It is never less than the distance
    between the profiles' yearly means and first yearly waves, three numbers that place each
    profile in space. The best of some stations in the cube around a profile is a first guess;
    a closer one can only lie in cubes that the guess's difference reaches. Their side grows with
    it, so they are few. Cubes with many stations are compared in parts, so no task holds more
    than a part of them. Ties go to the smaller station id.
    """
    waves = [[1.0] * 12] + [[math.sqrt(2) * f(2 * math.pi * (m + 0.5) / 12) for m in range(12)] for f in (math.cos, math.sin)]
    place = [sum(F.col("months")[m] * (w[m] / 12) for m in range(12)).alias(f"p{i}") for i, w in enumerate(waves)]
    sides, axes = F.explode(F.array(*map(F.lit, SIDES))).alias("side"), range(3)

    def in_cubes(profiles: DataFrame) -> DataFrame:
        return profiles.select("*", sides).select("*", *(F.floor(F.col(f"p{i}") / F.col("side")).alias(f"c{i}") for i in axes))

    def compared(asked: DataFrame) -> DataFrame:
        keys = [*CUBE, "part"]
        return asked.select("months", *keys).groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
            closest_in_part, "months array<double>, stn_id string, difference double"
        )

    held = in_cubes(offered.groupBy("months").agg(F.min("stn_id").alias("stn_id")).select("stn_id", "months", *place))
    sizes = held.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n")).withColumn("parts", F.ceil(F.col("n") / PART_STATIONS)).checkpoint()
    part = F.pmod(F.xxhash64("months"), F.col("parts")).alias("part")
    held = held.join(sizes, CUBE).select("stn_id", "months", *CUBE, part).checkpoint()
    asked = wanted.select("months").distinct().select("months", *place).checkpoint()

    fullness = F.when(F.col("n") >= GUESS_STATIONS, F.col("n")).otherwise(F.lit(2**62) - F.col("n")).alias("fullness")
    around = in_cubes(asked).join(sizes, CUBE).groupBy("months").agg(F.min(F.struct(fullness, *CUBE, "parts")).alias("cube"))
    guessed = compared(around.select("months", "cube.*").select("months", *CUBE, part)).select("months", "difference")
    reach = F.coalesce(F.col("difference") * (1 + 1e-9) + 1e-9, F.lit(SIDES[-1]))
    reached = asked.join(guessed, "months", "left").withColumn("reach", reach)
    reached = reached.withColumn("side", F.array_min(F.filter(F.array(*map(F.lit, SIDES)), lambda side: side >= F.least("reach", F.lit(SIDES[-1])))))
    for i in axes:
        ends = (F.floor((F.col(f"p{i}") + sign * F.col("reach")) / F.col("side")) for sign in (-1, 1))
        reached = reached.withColumn(f"c{i}", F.explode(F.sequence(*ends)))
    gaps = (F.greatest(F.col(f"c{i}") * F.col("side") - F.col(f"p{i}"), F.col(f"p{i}") - (F.col(f"c{i}") + 1) * F.col("side"), F.lit(0.0)) for i in axes)
    reached = reached.where(sum(gap * gap for gap in gaps) <= F.col("reach") * F.col("reach"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    best = compared(reached.join(sizes, CUBE).select("months", *CUBE, parts)).groupBy("months").agg(F.min(F.struct("difference", "stn_id")).alias("found"))
    return best.select("months", "found.stn_id", "found.difference")


def climate_analogues(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each place, the station whose year is most like the place's year after full warming.

    Years are compared by their monthly mean temperatures; only places and catalogue stations
    with all twelve take part, a place's own station among them. Places that match the same
    stations share one search.
    """
    listed = inputs.stations.groupBy("stn_id").agg(F.min_by("name", "line_no").alias("station_name"))
    station_days = station_day_wide(inputs.readings, settings).where(is_baseline_day(F.col("rec_date"), settings))
    stations = monthly_profiles(station_days.withColumnRenamed("rec_date", "day_key"), "stn_id").join(listed, "stn_id").checkpoint()
    place_days = place_day_values(inputs, settings).where(is_baseline_day(F.col("rec_date"), settings))
    places = monthly_profiles(place_days.withColumnRenamed("rec_date", "day_key"), "place")
    places = places.withColumn("months", F.transform("months", lambda m: m + F.lit(settings.total_rise))).checkpoint()
    found = closest_profiles(places, stations).join(stations.select("stn_id", "station_name"), "stn_id")
    return places.join(found, "months").select("place", "stn_id", "station_name", "difference")


def run_climate_analogues(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return climate_analogues(rp.load_inputs(spark, data_dir), settings)
