"""Subtotals of what stations measure, each against an aggregation of its own."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from farcast import tables
from farcast.operators.first import first_reading
from farcast.plans import analytics
from farcast.settings import DEFAULT_SETTINGS
from farcast.sources.catalog import scan_stations


DAYS = {(dt.date(2015, 1, 1) + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(365)}


def band_of(latitude):
    if latitude is None or not -90 <= latitude <= 90:
        return "unknown"
    south = next(s for s in (60, 30, 0, -30, -60, -90) if latitude >= s)
    return f"{south} to {south + 30}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_subtotal_equals_its_own_aggregation(spark, data_root, folder):
    readings = tables.readings(spark, f"{data_root}/{folder}")
    stations = scan_stations(tables.station_catalog(spark, f"{data_root}/{folder}"))
    latitudes: dict = {}
    for s in sorted(stations.collect(), key=lambda s: s["line_no"]):
        if s["latitude"] is not None:
            latitudes.setdefault(s["stn_id"], s["latitude"])
    expected: dict = {}
    for r in first_reading(readings).collect():
        if r["rec_date"] in DAYS and r["element"] in DEFAULT_SETTINGS.elements and not r["missing"]:
            key = (int(r["rec_date"][4:6]), r["element"], band_of(latitudes.get(r["stn_id"])))
            for shown in product((True, False), repeat=3):
                group = tuple(k if s else None for k, s in zip(key, shown))
                expected.setdefault(group, []).append(r["stn_id"])
    found = {tuple(r[:3]): tuple(r[3:]) for r in analytics.coverage_cube(readings, stations).collect()}
    expected = {group: (len(set(ids)), len(ids)) for group, ids in expected.items()}
    assert expected and found == expected


def test_bands_meet_at_their_southern_edge(spark):
    latitudes = [-90.0, -30.0, -0.1, 0.0, 59.9, 60.0, 90.0, 90.1, None]
    rows = spark.createDataFrame([(v,) for v in latitudes], "latitude double")
    bands = [r[0] for r in rows.select(analytics.latitude_band(rows["latitude"])).collect()]
    assert bands == [band_of(v) for v in latitudes]


def test_no_readings_have_no_subtotals_but_the_total(spark, small_dir):
    readings = tables.readings(spark, small_dir).limit(0)
    stations = scan_stations(tables.station_catalog(spark, small_dir))
    assert [tuple(r) for r in analytics.coverage_cube(readings, stations).collect()] in ([], [(None, None, None, 0, None)])
