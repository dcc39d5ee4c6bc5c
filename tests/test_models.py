"""Nearest station, identity groups and the linear imputer against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np

from farcast.operators.graph import identity_groups
from farcast.operators.nearest import _probe, _with_cube, nearest_by_grid, stations_in_reach
from farcast.plans.models import fit_tavg


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_station_matches_exhaustive_search(spark):
    rng = random.Random(7)
    # Made-up stations: a dense cluster, a sparse spread, two at the same spot, one near a pole.
    stations = [(f"S{i:04d}", f"N{i}", i + 1, rng.uniform(40, 41), rng.uniform(10, 11)) for i in range(40)]
    stations += [(f"T{i:04d}", f"M{i}", 100 + i, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(30)]
    stations += [("A0001", "TWIN", 500, 0.0, 0.0), ("A0000", "TWIN", 501, 0.0, 0.0), ("P0001", "POLE", 502, 89.9, 3.0)]
    places = [(f"P{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [("Origin", 0.0, 0.0), ("Cluster", 40.5, 10.5), ("North", 90.0, 0.0), ("Dateline", 10.0, 179.99)]
    sdf = spark.createDataFrame(stations, "stn_id string, name string, line_no bigint, latitude double, longitude double")
    pdf = spark.createDataFrame(places, "place string, latitude double, longitude double")
    got = {r["place"]: (r["stn_id"], r["distance_km"]) for r in nearest_by_grid(pdf, sdf).collect()}
    assert len(got) == len(places)
    for place, lat, lon in places:
        best = min(stations, key=lambda s: (haversine(lat, lon, s[3], s[4]), s[0], s[2]))
        assert got[place][0] == best[0], place
        assert math.isclose(got[place][1], haversine(lat, lon, best[3], best[4]), rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_search_enters_only_cubes_that_the_globe_passes(spark):
    rng = random.Random(5)
    places = [(f"P{i}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(500)]
    pdf = spark.createDataFrame(places, "place string, latitude double, longitude double")
    assert _probe(_with_cube(pdf, 0.05), 0.05).count() < 17 * len(places)


def test_only_stations_in_reach_are_compared(spark):
    rng = random.Random(6)
    spots = [(f"S{i:03d}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(300)]
    places = spark.createDataFrame([*spots, ("Lost", None, None), ("Half", 1.0, None)], "place string, latitude double, longitude double")
    stations = spark.createDataFrame([(s, s, 1, *at) for s, *at in [*spots, spots[0]]] + [("X", "X", 1, None, None)], "stn_id string, name string, line_no bigint, latitude double, longitude double")
    found = sorted((r["place"], r["stn_id"]) for r in stations_in_reach(places, stations, 0.2).collect())
    near = [(a[0], b[0]) for a in spots for b in [*spots, spots[0]] if 2 * math.sin(haversine(*a[1:], *b[1:]) / (2 * 6371.0)) <= 0.2]
    assert found == sorted(near) and len(near) > 2 * len(spots)


def test_identity_groups_match_union_find(spark):
    # Made-up catalogue lines: chains through shared names, an id with an empty name.
    lines = [
        ("A", "X"), ("B", "X"), ("B", "Y"), ("C", "Y"), ("D", "Z"), ("E", ""), ("F", "W"), ("F", "W"),
        ("G", "V"), ("H", "V"), ("C", "U"), ("I", "U"),
    ]
    df = spark.createDataFrame(lines, "stn_id string, name string")
    got = {r["stn_id"]: (r["group_id"], r["group_size"], r["names"]) for r in identity_groups(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for sid, name in lines:
        find(("id", sid))
        if name:
            a, b = find(("id", sid)), find(("name", name))
            if a != b:
                parent[a] = b
    groups = {}
    for sid, _ in lines:
        groups.setdefault(find(("id", sid)), set()).add(sid)
    for sid, _ in lines:
        members = groups[find(("id", sid))]
        names = {n for s, n in lines if s in members and n}
        assert got[sid] == (min(members), len(members), len(names)), sid


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    hi = rng.uniform(-100, 400, 500)
    lo = hi - rng.uniform(20, 150, 500)
    avg = 3.0 + 0.45 * hi + 0.5 * lo + rng.normal(0, 5, 500)
    rows = [(f"S{i % 7}", f"2015{1 + i % 12:02d}{1 + i % 28:02d}", float(a), float(h), float(l), None, None, None)
            for i, (a, h, l) in enumerate(zip(avg, hi, lo))]
    # Rows outside the plausible range or outside the year are left out of the fit.
    rows += [("S0", "20150101", -9999.0, 10.0, 5.0, None, None, None), ("S0", "20160101", 1.0, 2.0, 3.0, None, None, None)]
    wide = spark.createDataFrame(
        rows, "stn_id string, rec_date string, tavg double, tmax double, tmin double, prcp double, snow double, snwd double"
    )
    model = fit_tavg(wide)
    x = np.column_stack([np.ones(500), hi, lo])
    coef, *_ = np.linalg.lstsq(x, avg, rcond=None)
    rmse = math.sqrt(np.mean((avg - x @ coef) ** 2))
    assert model["n"] == 500
    assert np.allclose([model["a"], model["b"], model["c"]], coef, rtol=1e-7, atol=1e-7)
    assert math.isclose(model["rmse"], rmse, rel_tol=1e-7)
