"""Spells, outlooks, analogues and condition rules against plain loops over the same values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farcast import tables
from farcast.operators.first import station_day_wide
from farcast.plans import climate, condition_rules, many_dates, report as rp

YEAR = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(365)]
KEYS = {day.strftime("%Y%m%d"): i for i, day in enumerate(YEAR)}


def close(a, b):
    return a is b is None or a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)


def degrees(row):
    raw = next((row[c] for c in ("tavg", "tmax", "tmin") if row[c] is not None), None)
    return raw / 10 if raw is not None and -900 <= raw <= 600 else None


def test_spells_match_a_plain_loop(spark, small_dir):
    readings = tables.readings(spark, small_dir)
    kinds: dict = {}
    for r in station_day_wide(readings).collect():
        if r["rec_date"] in KEYS:
            day = KEYS[r["rec_date"]]
            prcp, tmin = r["prcp"], r["tmin"]
            if prcp is not None and prcp >= 0:
                kinds.setdefault((r["stn_id"], "wet" if prcp > 0 else "dry"), set()).add(day)
            if tmin is not None and -900 <= tmin < 0:
                kinds.setdefault((r["stn_id"], "frost"), set()).add(day)
    expected = {}
    for key, days in kinds.items():
        starts = sorted(d for d in days if d - 1 not in days)
        lengths = [next(n for n in range(1, 400) if s + n not in days) for s in starts]
        at = lengths.index(max(lengths))
        expected[key] = (YEAR[starts[at]], YEAR[starts[at] + lengths[at] - 1], lengths[at], len(starts))
    assert {tuple(r[:2]): tuple(r[2:]) for r in climate.weather_spells(readings).collect()} == expected


def test_outlook_and_rules_match_plain_loops(spark, small_dir):
    inputs = rp.load_inputs(spark, small_dir)
    chosen = [r["place"] for r in inputs.places.orderBy("place").limit(6).collect()]
    inputs = rp.for_places(inputs, chosen)
    values = {(r["place"], r["rec_date"]): r for r in many_dates.place_day_values(inputs).collect()}
    weather = {(r["place"], r["day_key"]): r for r in many_dates.place_day_weather(inputs).collect()}
    rows = climate.place_outlook(inputs).collect()
    assert len(rows) == len(weather) == 365 * len(chosen)
    keys = list(KEYS)
    for r in rows[::13]:
        around = [(r["place"], keys[(KEYS[r["day_key"]] + i) % 365]) for i in range(-7, 8)]
        measured = [weather[k]["condition"] for k in around if k in values and any((values[k][c] or 0) >= 0 and values[k][c] is not None for c in ("prcp", "snow", "snwd"))]
        warmth = [d for k in around if k in values and (d := degrees(values[k])) is not None]
        assert (r["measured_days"], r["temperature_days"]) == (len(measured), len(warmth))
        for name in ("Rain", "Snow"):
            assert close(r[f"{name.lower()}_share"], measured.count(name) / len(measured) if measured else None)
        assert close(r["mean_temperature"], sum(warmth) / len(warmth) if warmth else None)
        assert close(r["min_temperature"], min(warmth, default=None)) and close(r["max_temperature"], max(warmth, default=None))
    named = {(r["place"], r["day_key"]): r for r in condition_rules.conditions_by_rules(inputs).collect()}
    assert named.keys() == weather.keys()
    plain = condition_rules.conditions_by_rules(inputs, tuple(r for r in condition_rules.DEFAULT_RULES if r.condition != "Freezing Rain"))
    assert {(r["place"], r["day_key"]): r["condition"] for r in plain.collect()} == {k: w["condition"] for k, w in weather.items()}
    for key, r in named.items():
        v = values.get(key)
        freezing = v is not None and weather[key]["condition"] == "Rain" and v["tmin"] is not None and -900 <= v["tmin"] < 0
        assert r["condition"] == ("Freezing Rain" if freezing else weather[key]["condition"])


def test_rules_come_from_a_file_and_faulty_ones_are_named(spark, small_dir, scratch):
    with open(f"{scratch}/rules.txt", "w") as file:
        file.write("# made up\nHot: TMAX >= 300\n\nDry: PRCP = 0, SNOW<=0\n")
    rules = condition_rules.read_rules(spark, f"{scratch}/rules.txt")
    assert rules == (condition_rules.Rule("Hot", (("TMAX", ">=", 300.0),)), condition_rules.Rule("Dry", (("PRCP", "=", 0.0), ("SNOW", "<=", 0.0))))
    with open(f"{scratch}/faulty.txt", "w") as file:
        file.write("Hot: TMAX >= 300\nRain PRCP > 0\nWind: AWND > 3\nOdd: TMAX > warm\n")
    with pytest.raises(ValueError, match="line 2 .*line 3 .*AWND.*line 4 "):
        condition_rules.run_conditions_by_rules(spark, small_dir, f"{scratch}/faulty.txt", f"{scratch}/out")
    assert condition_rules.sinks.read_parquet_if_exists(spark, f"{scratch}/out") is None


def test_analogues_match_all_pairs(spark, small_dir):
    inputs = rp.load_inputs(spark, small_dir)
    profiles = []
    for days, key in ((station_day_wide(inputs.readings), "stn_id"), (many_dates.place_day_values(inputs), "place")):
        months: dict = {}
        for r in days.where(F.col("rec_date").isin(list(KEYS))).collect():
            if (d := degrees(r)) is not None:
                months.setdefault(r[key], {}).setdefault(r["rec_date"][4:6], []).append(d)
        profiles.append({k: [sum(m[x]) / len(m[x]) for x in sorted(m)] for k, m in months.items() if len(m) == 12})
    stations, places = profiles
    listed = {r["stn_id"] for r in inputs.stations.collect()}
    rows = {r["place"]: r for r in climate.climate_analogues(inputs).collect()}
    assert rows.keys() == places.keys() and rows
    for place, wanted in places.items():
        differences = {s: math.sqrt(sum((a + 5 - b) ** 2 for a, b in zip(wanted, months)) / 12) for s, months in stations.items() if s in listed}
        assert math.isclose(rows[place]["difference"], min(differences.values()), abs_tol=1e-9)
        assert math.isclose(differences[rows[place]["stn_id"]], rows[place]["difference"], abs_tol=1e-9)


def test_close_profiles_are_found_across_parts(spark, monkeypatch):
    """Made-up noisy profiles, some twice, one far from all others, compared 40 stations at a time."""
    monkeypatch.setattr(climate, "PART_STATIONS", 40)
    monkeypatch.setattr(climate, "GUESS_STATIONS", 10)
    chance = random.Random(3)
    profiles = [[10 + 8 * math.cos(m / 2) + chance.gauss(0, 3) for m in range(12)] for _ in range(400)]
    offered = {f"S{i:03}": months for i, months in enumerate(profiles[:300] + profiles[:20])}
    wanted = profiles[10:12] + profiles[300:] + [[-85.0] * 12]
    rows = climate.closest_profiles(
        spark.createDataFrame([(months,) for months in wanted + wanted[:5]], "months array<double>"),
        spark.createDataFrame(list(offered.items()), "stn_id string, months array<double>"),
    ).collect()
    found = {tuple(r["months"]): (r["stn_id"], r["difference"]) for r in rows}
    assert len(rows) == len(found) == len(wanted)
    for months in wanted:
        difference, stn_id = min((math.sqrt(sum((a - b) ** 2 for a, b in zip(months, theirs)) / 12), s) for s, theirs in offered.items())
        assert found[tuple(months)][0] == stn_id and math.isclose(found[tuple(months)][1], difference, abs_tol=1e-9)
