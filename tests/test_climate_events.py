"""Level shifts and storms against plain loops over the same values, and planted shifts."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from farcast import tables
from farcast.operators.first import station_day_wide
from farcast.operators.nearest import stations_within
from farcast.plans import climate_events, report as rp
from farcast.plans.fills import located_stations

START = dt.date(2015, 1, 1)


def best_cut(series, min_days):
    """Score, place and shift of the best cut, from the two sides' standardised means."""
    mean, deviation, found = statistics.fmean(series), statistics.stdev(series), (0.0, None, None)
    for k in range(min_days, len(series) - min_days + 1):
        before, after = statistics.fmean(series[:k]), statistics.fmean(series[k:])
        score = k * ((before - mean) / deviation) ** 2 + (len(series) - k) * ((after - mean) / deviation) ** 2
        if score > found[0] + 1e-9:
            found = (score, k, after - before)
    return found


def test_shifts_match_a_plain_search(spark):
    """Made-up series with and without a shift, a constant one, a short one and an empty table."""
    chance = random.Random(6)
    series = {f"S{i}": [chance.gauss(0, 1) + (1.5 if i % 2 and d >= 20 + i else 0) for d in range(60)] for i in range(20)}
    series |= {"constant": [1.0] * 50, "short": [0.0] * 5 + [9.0] * 5}
    rows = [(name, START + dt.timedelta(days=3 * d), x) for name, values in series.items() for d, x in enumerate(values)]
    frame = spark.createDataFrame(rows, "stn_id string, day date, difference double")
    found = {r["stn_id"]: r for r in climate_events.level_shifts(frame, min_days=10, min_score=12.0).collect()}
    expected = {name: best_cut(values, 10) for name, values in series.items() if name.startswith("S")}
    expected = {name: cut for name, cut in expected.items() if cut[0] >= 12}
    assert found.keys() == expected.keys() and len(found) >= 8
    for name, (score, k, shift) in expected.items():
        r = found[name]
        assert r["first_day"] == START + dt.timedelta(days=3 * k) and (r["days_before"], r["days_after"]) == (k, 60 - k)
        assert math.isclose(r["score"], score, rel_tol=1e-6) and math.isclose(r["shift"], shift, rel_tol=1e-6)
    assert climate_events.level_shifts(frame.limit(0)).count() == 0


def test_a_planted_shift_is_found(spark, mid_dir):
    """One station's temperatures are raised by 15 degrees from July on, made up for the test."""
    inputs = rp.load_inputs(spark, mid_dir)
    days = climate_events.level_differences(inputs.readings, inputs.stations).checkpoint()
    chosen = days.groupBy("stn_id").count().orderBy(F.desc("count"), "stn_id").first()["stn_id"]
    number = F.col("value").try_cast("int")
    moved = (F.col("stn_id") == chosen) & (F.col("rec_date") >= "20150701") & F.col("element").isin("TAVG", "TMAX", "TMIN") & number.between(-900, 450)
    shifted = inputs.readings.withColumn("value", F.when(moved, (number + 150).cast("string")).otherwise(F.col("value")))
    found = {r["stn_id"]: r for r in climate_events.level_shifts(climate_events.level_differences(shifted, inputs.stations)).collect()}
    assert abs(found[chosen]["first_day"] - dt.date(2015, 7, 1)) <= dt.timedelta(days=5)
    assert 10 < found[chosen]["shift"] < 20


@pytest.mark.parametrize("min_near", [1, 3])
def test_storms_match_a_plain_search(spark, small_dir, min_near):
    readings, stations, max_km = tables.readings(spark, small_dir), rp.load_inputs(spark, small_dir).stations, 700.0
    places = {r["stn_id"]: tuple(math.radians(r[c]) for c in ("latitude", "longitude")) for r in located_stations(stations).collect()}
    rain = {}
    for r in station_day_wide(readings).collect():
        if r["stn_id"] in places and r["rec_date"].isdigit() and r["rec_date"].startswith("2015") and r["prcp"] is not None and 10 <= r["prcp"] <= climate_events.PLAUSIBLE_RAIN:
            try:
                day = dt.datetime.strptime(r["rec_date"], "%Y%m%d").date()
            except ValueError:
                continue
            rain[f"{r['rec_date']} {r['stn_id']}"] = (r["stn_id"], day, r["prcp"])

    def is_near(a, b):
        if abs((a[1] - b[1]).days) > 1:
            return False
        (la, lo), (lb, mo) = places[a[0]], places[b[0]]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
        return a[0] == b[0] or 2 * 6371.0 * math.asin(min(1, math.sqrt(h))) <= max_km

    near = {k: [o for o in rain if is_near(rain[k], rain[o])] for k in rain}
    dense = {k for k in rain if len(near[k]) >= min_near}
    storm = {}
    for k in sorted(dense):
        waiting = [k] if k not in storm else []
        while waiting:
            at = waiting.pop()
            if at not in storm:
                storm[at] = k
                waiting += [o for o in near[at] if o in dense]
    members = {}
    for k in rain:
        first = k if k in dense else min((o for o in near[k] if o in dense), default=None)
        if first:
            members.setdefault(storm[first], []).append(rain[k])
    expected = {
        s: (min(r[1] for r in m), max(r[1] for r in m), len({r[0] for r in m}), len(m), round(sum(r[2] for r in m) / 10, 6), max(r[2] for r in m) / 10)
        for s, m in members.items()
    }
    rows = climate_events.storm_clusters(readings, stations, max_km, min_near).collect()
    assert {r["storm"]: (*r[1:5], round(r["total_rain"], 6), r["most_rain"]) for r in rows} == expected and len(expected) > 3
    assert climate_events.storm_clusters(readings.limit(0), stations).count() == 0


def test_stations_in_a_crowd_are_not_listed_in_pairs(spark):
    """1,000 made-up stations within a few kilometres, and two pairs that are 100 km apart."""
    crowd = [(f"C{i:04}", 50 + i / 100_000, 8.0) for i in range(1000)]
    pairs = [("A1", -20.0, 179.6), ("A2", -20.0, -179.45), ("B1", 89.5, 0.0), ("B2", 89.6, 180.0)]
    blocks = stations_within(spark.createDataFrame(crowd + pairs, "stn_id string, latitude double, longitude double"), 150.0).collect()
    assert len(blocks) <= 8 * 1004
    home = {r["stn_id"]: r["block"] for r in blocks if r["own"]}
    assert len(home) == sum(r["own"] for r in blocks) == 1004
    seen = {(r["stn_id"], r["block"]) for r in blocks}
    for a, b in (("A1", "A2"), ("B1", "B2"), ("C0000", "C0999")):
        assert (a, home[b]) in seen and (b, home[a]) in seen
