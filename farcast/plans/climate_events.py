"""Events in the baseline year: shifts in the level of a station's temperatures, and storms."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day, parse_yyyymmdd
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW, PLAUSIBLE_RAIN
from farcast.operators.first import station_day_wide
from farcast.operators.graph import connected_components
from farcast.operators.nearest import EARTH_RADIUS_KM, stations_within
from farcast.plans.fills import located_stations
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources.catalog import scan_stations

BAND_DEGREES = 5


def level_differences(readings: DataFrame, stations: DataFrame, min_others: int = 5, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """stn_id, day and difference: how much warmer a station was than others at its latitude.

    The difference, in degrees Celsius, is the mean over the temperature elements that the
    station reports on the day, each against the mean of all other stations in the same band of
    latitude. Elements with fewer than min_others others are left out. Because the season moves
    a whole band, what remains is the station's own level. There are at most 37 bands a day, so
    their means are a small table whatever the number of stations.
    """
    banded = located_stations(stations).select("stn_id", F.floor(F.col("latitude") / BAND_DEGREES).alias("band"))
    days = station_day_wide(readings, settings).where(is_baseline_day(F.col("rec_date"), settings)).join(banded, "stn_id")
    kinds = F.explode(F.array(*(F.struct(F.lit(c).alias("element"), F.col(c).alias("value")) for c in ("tavg", "tmax", "tmin"))))
    values = days.select("stn_id", "band", "rec_date", kinds.alias("kind")).select("stn_id", "band", "rec_date", "kind.*")
    values = values.where(F.col("value").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)).checkpoint()
    keys = ["band", "rec_date", "element"]
    bands = values.groupBy(*keys).agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).where(F.col("n") > min_others)
    others = (F.col("total") - F.col("value")) / (F.col("n") - 1)
    compared = values.join(bands, keys).groupBy("stn_id", "rec_date").agg((F.avg(F.col("value") - others) / 10).alias("difference"))
    return compared.select("stn_id", parse_yyyymmdd(F.col("rec_date")).alias("day"), "difference")


def level_shifts(differences: DataFrame, min_days: int = 10, min_score: float = 15.0) -> DataFrame:
    """Stations whose level changed, with the first day of the new level.

    differences has stn_id, day and difference. A cut of a station's series into before and
    after scores n * s^2 / (v * k * (n - k)), where s is the sum of the first k of n deviations
    from the series' mean and v its variance: the standard normal homogeneity test. The best
    cut with min_days on both sides counts, the earliest of equals, if it reaches min_score,
    which chance alone reaches in fewer than one series in a hundred. shift is the mean after
    the cut less the mean before.
    """
    whole = Window.partitionBy("stn_id")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    centred = differences.select(
        "stn_id", "day", (F.col("difference") - F.avg("difference").over(whole)).alias("deviation"),
        F.count(F.lit(1)).over(whole).alias("n"), F.var_samp("difference").over(whole).alias("variance"),
    )
    cuts = centred.select("*", F.sum("deviation").over(so_far).alias("s"), F.count(F.lit(1)).over(so_far).alias("k"))
    cuts = cuts.where((F.col("k") >= min_days) & (F.col("n") - F.col("k") >= min_days) & (F.col("variance") > 0))
    after, sides = F.col("n") - F.col("k"), F.col("k") * (F.col("n") - F.col("k"))
    scored = cuts.select(
        "stn_id", "day", F.col("k").alias("days_before"), after.alias("days_after"),
        (-F.col("s") * F.col("n") / sides).alias("shift"), (F.col("n") * F.col("s") * F.col("s") / (F.col("variance") * sides)).alias("score"),
    )
    best = F.min(F.struct((-F.col("score")).alias("order"), "day", "shift", "days_before", "days_after", "score")).alias("best")
    return scored.groupBy("stn_id").agg(best).where(F.col("best.score") >= min_score).select(
        "stn_id", F.col("best.day").alias("first_day"), "best.shift", "best.days_before", "best.days_after", "best.score"
    )


def run_climate_breaks(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Find stations that were moved or refitted: their temperatures shift against others."""
    stations = scan_stations(tables.station_catalog(spark, data_dir))
    return level_shifts(level_differences(tables.readings(spark, data_dir), stations, settings=settings))


# Days that a block's rain is looked at together, and most pairs of rain days compared at once.
BLOCK_DAYS, MOST_PAIRS = 64, 2_000_000


def near_pairs(days: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, max_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions i and j of all near rain days, each near itself, from their days and radians.

    Rain days are sorted by cubes as wide as the distance and by day, so those that may be near
    stand together in 27 cubes.
    """
    side = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    ends = np.stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    cubes = np.floor(ends / side).astype(np.int64)
    cubes -= cubes.min(axis=1, keepdims=True) - 1
    width, span = int(cubes.max()) + 2, int(days.max() - days.min()) + 3
    scale = np.array([width * width, width, 1]) * span
    key = scale @ cubes + days - days.min() + 1
    order = np.argsort(key, kind="stable")
    ranked, found = key[order], []
    for step in itertools.product((-1, 0, 1), repeat=3):
        low, high = (np.searchsorted(ranked, key + scale @ step + d, end) for d, end in ((-1, "left"), (1, "right")))
        counts = high - low
        for part in np.array_split(np.arange(len(days)), 1 + int(counts.sum()) // MOST_PAIRS):
            n = counts[part]
            i = np.repeat(part, n)
            j = order[np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)]
            h = np.sin((latitude[j] - latitude[i]) / 2) ** 2 + np.cos(latitude[i]) * np.cos(latitude[j]) * np.sin((longitude[j] - longitude[i]) / 2) ** 2
            near = (i == j) | (2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(h))) <= max_km)
            found.append((i[near], j[near]))
    return tuple(map(np.concatenate, zip(*found)))


def storms_in_block(rain: pd.DataFrame, max_km: float, min_near: int) -> pd.DataFrame:
    """rain_day, own and part: the first dense rain day of the part of a storm seen in a block.

    Dense rain days are listed in every block that sees them, others only in their own.
    """
    if not rain["own"].any():
        return pd.DataFrame(columns=["rain_day", "own", "part"], dtype=object)
    rain = rain.sort_values("rain_day", ignore_index=True)
    names, own = rain["rain_day"].to_numpy(), rain["own"].to_numpy(dtype=bool)
    i, j = near_pairs(rain["day_no"].to_numpy(), *(np.radians(rain[c].to_numpy()) for c in ("latitude", "longitude")), max_km)
    dense = np.bincount(i, minlength=len(rain)) >= min_near
    i, j = i[dense[j]], j[dense[j]]
    first = np.full(len(rain), len(rain))
    np.minimum.at(first, i, j)
    inner = dense[i]
    a, b, part, before = i[inner], j[inner], np.arange(len(rain)), None
    while before is None or (part != before).any():
        before = part.copy()
        np.minimum.at(part, a, before[b])
        part = part[part]
    listed = np.flatnonzero(dense | own & (first < len(rain)))
    return pd.DataFrame({"rain_day": names[listed], "own": own[listed], "part": names[part[np.where(dense, np.arange(len(rain)), first)[listed]]]})


def storm_clusters(
    readings: DataFrame, stations: DataFrame, max_km: float = 150.0, min_near: int = 3, min_rain: float = 10.0,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Storms: rain that nearby stations report on the same or on consecutive days.

    A rain day is a station's day with min_rain or more, in tenths of a millimetre. Two are near
    if their stations are at most max_km apart and their days at most one. Rain days with
    min_near near ones, themselves included, are dense; near dense ones belong to one storm.
    Other rain days join the storm of the first dense one near them, by day and station, or
    none. A storm is named by its first dense rain day. Rain is in millimetres.

    Storms are found in blocks of stations and days that overlap by twice the distance, which is
    enough to tell whether the near ones of a block's own rain days are dense. Parts of a storm
    that share a dense rain day are then one.
    """
    day = parse_yyyymmdd(F.col("rec_date"))
    rain = station_day_wide(readings, settings).where(is_baseline_day(F.col("rec_date"), settings) & F.col("prcp").between(min_rain, PLAUSIBLE_RAIN))
    rain = rain.select("stn_id", day.alias("day"), "prcp", F.concat_ws(" ", "rec_date", "stn_id").alias("rain_day")).checkpoint()
    seen = rain.withColumn("day_no", F.unix_date("day")).join(stations_within(located_stations(stations), 2 * max_km), "stn_id")
    spans = F.sequence(*(F.floor((F.col("day_no") + d) / BLOCK_DAYS) for d in (-2, 2)))
    seen = seen.withColumn("span", F.explode(spans)).select(
        "block", "span", "rain_day", "day_no", "latitude", "longitude", (F.col("own") & (F.floor(F.col("day_no") / BLOCK_DAYS) == F.col("span"))).alias("own")
    )
    parts = seen.groupBy("block", "span").applyInPandas(
        lambda block: storms_in_block(block, max_km, min_near), "rain_day string, own boolean, part string"
    ).checkpoint()
    shared = parts.groupBy("rain_day").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1)
    storms = connected_components(shared.select(F.array_min("parts").alias("first"), F.explode("parts").alias("part")))
    placed = parts.where("own").join(storms.withColumnRenamed("node", "part"), "part", "left").join(rain, "rain_day")
    return placed.groupBy(F.coalesce("component", "part").alias("storm")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.countDistinct("stn_id").alias("stations"),
        F.count(F.lit(1)).alias("rain_days"), (F.sum("prcp") / 10).alias("total_rain"), (F.max("prcp") / 10).alias("most_rain"),
    )


def run_storm_clusters(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return storm_clusters(tables.readings(spark, data_dir), scan_stations(tables.station_catalog(spark, data_dir)), settings=settings)
