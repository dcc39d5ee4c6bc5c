"""Exact nearest-station search with equi-joins on a grid of cubes.

Points on the sphere become unit vectors, and space is cut into cubes of side ``cell``
(in Earth radii). A station whose chord distance to a place is at most one cube side lies
in one of the 27 cubes around the place's cube, so once the best candidate among those
cubes is no farther than one side, no station outside them can be closer. Places that are
not settled yet search again on a grid of four times the side. Great-circle distance grows with
chord distance, so ranking by either gives the same station.

Every step is an equi-join on cube coordinates: a place is paired only with stations in
nearby cubes, never with the whole catalogue.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km."""
    dlat = F.radians(lat2) - F.radians(lat1)
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _with_cube(df: DataFrame, cell: float) -> DataFrame:
    ends = zip(("cx", "cy", "cz"), unit_vector(F.col("latitude"), F.col("longitude")))
    return df.select("*", *(F.floor(end / cell).alias(c) for c, end in ends))


def _probe(places: DataFrame, cell: float) -> DataFrame:
    """Each place once per cube that the sphere passes through within one cube side of the place.

    All points lie on the sphere, so other cubes are empty or hold only stations too far away.
    """
    steps = F.sequence(F.lit(-1), F.lit(1))
    around = (
        places.select("*", F.explode(steps).alias("dx"))
        .select("*", F.explode(steps).alias("dy"))
        .select("*", F.explode(steps).alias("dz"))
        .select(
            *[c for c in places.columns if c not in ("cx", "cy", "cz")],
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    sides = [(F.col(c) * cell, (F.col(c) + 1) * cell) for c in ("cx", "cy", "cz")]
    closest = sum(F.pow(F.greatest(low, -high, F.lit(0.0)), 2) for low, high in sides)
    farthest = sum(F.pow(F.greatest(-low, high), 2) for low, high in sides)
    ends = unit_vector(F.col("latitude"), F.col("longitude"))
    away = sum(F.pow(F.greatest(low - end, end - high, F.lit(0.0)), 2) for end, (low, high) in zip(ends, sides))
    return around.where((closest <= 1 + 1e-9) & (farthest >= 1 - 1e-9) & (away <= cell * cell + 1e-9))


def _station_cubes(stations: DataFrame, cell: float, by: tuple[str, ...]) -> DataFrame:
    return _with_cube(stations, cell).select(
        *by,
        "stn_id",
        F.col("name").alias("station_name"),
        "line_no",
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lon"),
        "cx",
        "cy",
        "cz",
    )


def stations_in_reach(places: DataFrame, stations: DataFrame, cell: float, by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a place and a station at most one cube side apart, with their distance d in km.

    Farther stations of the cubes searched are dropped here, so they are never sorted or moved.
    """
    pairs = _probe(_with_cube(places, cell), cell).join(_station_cubes(stations, cell, by), ["cx", "cy", "cz", *by])
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon"))
    near = pairs.select("place", *by, dist.alias("d"), "stn_id", "line_no", "station_name")
    return near.where(2 * F.sin(F.col("d") / (2 * EARTH_RADIUS_KM)) <= cell)


def stations_within(stations: DataFrame, max_km: float) -> DataFrame:
    """stn_id, latitude, longitude, block and own: the stations in blocks of neighbours.

    stations has one row of stn_id, latitude and longitude per station. Each is one block's own
    and also stands in the other blocks that reach within max_km of it, so a block holds all
    stations at most max_km from its own. Blocks are four times as wide as the distance: a
    station stands in few, however many others are near.
    """
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    side = 4 * chord
    ends = dict(zip(("bx", "by", "bz"), unit_vector(F.col("latitude"), F.col("longitude"))))
    placed = stations.select("stn_id", "latitude", "longitude", F.concat_ws(" ", *(F.floor(end / side) for end in ends.values())).alias("home"))
    for c, end in ends.items():
        placed = placed.withColumn(c, F.explode(F.sequence(F.floor((end - chord) / side), F.floor((end + chord) / side))))
    block = F.concat_ws(" ", *ends)
    return placed.select("stn_id", "latitude", "longitude", block.alias("block"), (block == F.col("home")).alias("own"))


def nearest_by_grid(
    places: DataFrame, stations: DataFrame, cell: float = 0.002, by: tuple[str, ...] = (), others_only: bool = False
) -> DataFrame:
    """place, stn_id, station_name and distance_km of each place's nearest station.

    places: place, latitude, longitude. stations: stn_id, name, line_no, latitude,
    longitude. Ties go to the smaller stn_id, then the smaller line_no. Each round looks
    at the stations within one cube side of every unsettled place and settles the places that
    have any; the cube side then grows fourfold. A chord never exceeds 2, so the round whose
    side reaches 2 settles every remaining place (six rounds at most).

    The first side, 0.002 Earth radii (about 13 km), keeps the candidates of a place in a
    dense station network to the few stations around it; only places that are not settled
    go on to larger cubes, where stations are sparse.

    by names columns of both inputs that must be equal, such as the day on which a station
    reported; each place then has one row per value. others_only leaves out a station whose
    id is the place itself. A place without any station has no row.
    """
    pending = places.select("place", *by, "latitude", "longitude").checkpoint()
    settled = []
    while True:
        candidates = stations_in_reach(pending, stations, cell, by)
        if others_only:
            candidates = candidates.where("place != stn_id")
        best = (
            candidates.groupBy("place", *by)
            .agg(F.min(F.struct("d", "stn_id", "line_no", "station_name")).alias("b"))
            .select("place", *by, "b.stn_id", "b.station_name", F.col("b.d").alias("distance_km"))
            .checkpoint()
        )
        settled.append(best)
        if cell >= 2.0:
            break
        pending = pending.join(best.select("place", *by), ["place", *by], "left_anti").checkpoint()
        if pending.isEmpty():
            break
        cell *= 4
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result
