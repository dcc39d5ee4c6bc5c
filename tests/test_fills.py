"""Fills, name suggestions, histories and flag audits against brute-force versions and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from farcast.operators.first import station_day_wide
from farcast.operators.matching import place_stations, suggest_names, unmatched_places
from farcast.plans import fills, location_model, report as rp
from farcast.plans.audits import quality_flag_impact, reading_history
from farcast.plans.table_jobs import temperature_fallback

READINGS = "seq long, stn_id string, rec_date string, element string, value string, m_flag string, q_flag string, s_flag string, obs_time string"


def station_line(stn_id: str, latitude: float, longitude: float, name: str) -> str:
    return f"{stn_id:<11} {latitude:8.4f} {longitude:9.4f} {10.0:6.1f}    {name:<30}"


def made_up_inputs(spark, readings):
    """Two stations and two places, made up for these tests."""
    stations = [(1, station_line("A1", 10, 10, "NORTH")), (2, station_line("B2", 20, 20, "SOUTH"))]
    places = [(1, "NORTH,Here,10.5,10.5,5"), (2, "NOWHERE,There,19,19,5"), (3, "NOWHERE,Lost,,,5")]
    rows = [(i, s, d, e, v, None, q, None, None) for i, (s, d, e, v, q) in enumerate(readings)]
    return rp.parsed_inputs(
        spark.createDataFrame(rows, READINGS), spark.createDataFrame(stations, "line_no long, line string"),
        spark.createDataFrame(places, "line_no long, line string"),
    )


def kilometres(a, b):
    (la1, lo1), (la2, lo2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_gaps_take_the_nearest_station_of_the_day(spark, small_dir):
    inputs = rp.load_inputs(spark, small_dir)
    located = {r["stn_id"]: (r["latitude"], r["longitude"]) for r in fills.located_stations(inputs.stations).collect()}
    donors: dict = {}
    for r in temperature_fallback(station_day_wide(inputs.readings)).where("temperature_raw between -900 and 600").collect():
        if r["stn_id"] in located:
            donors.setdefault(r["rec_date"], []).append(r)
    places = {r["place"]: (r["latitude"], r["longitude"]) for r in fills.with_location(inputs.places).collect()}
    rows = fills.complete_place_temperatures(inputs).collect()
    assert len(rows) == 365 * inputs.places.count()
    filled = [r for r in rows if r["stn_id"]]
    assert filled
    for r in filled[::97]:
        distance, stn_id = min((kilometres(places[r["place"]], located[d["stn_id"]]), d["stn_id"]) for d in donors[r["day_key"]])
        assert r["stn_id"] == stn_id and math.isclose(r["distance_km"], distance, abs_tol=1e-6)


def test_fills_of_a_hidden_value(spark):
    inputs = made_up_inputs(spark, [("A1", "20150101", "TAVG", "100", None), ("B2", "20150101", "TAVG", "130", None), ("B2", "20150102", "TAVG", "90", None)])
    errors = {r["method"]: r for r in fills.compare_temperature_fills(inputs.readings, inputs.stations).collect()}
    assert (errors["nearest"]["n"], errors["nearest"]["mean_abs_error"]) == (2, 30.0)
    assert (errors["extremes"]["n"], errors["extremes"]["rmse"]) == (0, None)
    assert errors["random"]["n"] == 3
    rows = {(r["place"], r["day_key"]): r for r in fills.complete_place_temperatures(inputs).collect()}
    assert rows["Here", "20150101"]["temperature"] == 12.0 and rows["Here", "20150101"]["stn_id"] is None
    assert rows["Here", "20150102"]["stn_id"] == "B2" and rows["There", "20150101"]["stn_id"] == "B2"
    assert rows["Lost", "20150101"]["temperature"] is None and rows["There", "20150103"]["temp_source"] is None


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_are_the_closest_names(spark):
    names = ["OSLO", "BERGEN", "MALMÖ", "LUND", "LUNA", ""]
    asked = ["oslo ", "Bergn", "malmo", "lunx", "a very long name that is close to nothing", " ", None]
    stations = spark.createDataFrame([(n,) for n in names * 2], "name string")
    places = spark.createDataFrame([(str(i), n) for i, n in enumerate(asked)], "place string, name string")
    found = {r["name"]: (r["edits"], r["suggestion"]) for r in suggest_names(places, stations).collect()}
    assert found == {n: min((edits(n.strip().upper(), k), k) for k in names if k) for n in asked if n and n.strip()}
    assert suggest_names(places, stations.limit(0)).count() == 0


def test_suggestions_match_all_pairs_and_near_names(spark):
    chance = random.Random(4)
    names = ["".join(chance.choice("ABÉ ") for _ in range(chance.randrange(1, 30))) for _ in range(150)] + ["STRASSE", " Lund"]
    asked = ["".join(chance.choice("abé ") for _ in range(chance.randrange(1, 40))) for _ in range(60)] + ["Straße", "LUND", "zzz"]
    stations = spark.createDataFrame([(n, n) for n in names], "stn_id string, name string")
    places = spark.createDataFrame([(n, n) for n in asked], "place string, name string").distinct()
    found = {r["name"]: (r["edits"], r["suggestion"]) for r in suggest_names(places, stations).collect()}
    assert found == {n: min((edits(n.strip().upper(), k.strip().upper()), k) for k in names) for n in asked if n.strip()}
    near = {r["name"] for r in unmatched_places(places, stations, place_stations(places, stations)).where("near_name").collect()}
    assert {n for n, (distance, _) in found.items() if distance == 0} == {n for n in near if n.strip()} >= {"Straße", "LUND"}


def test_history_of_one_reading(spark):
    inputs = made_up_inputs(spark, [("A1", "20150101", "TAVG", "10", None)])
    at = [dt.datetime(2015, 2, day) for day in range(1, 6)]
    lines = [("f1", 1, at[0], "10"), ("f2", 1, at[1], "20"), ("f3", 1, at[2], "99"), ("f3", 2, at[2], "10"), ("f3", 2, at[2], "10"), ("f4", 1, at[3], "x"), ("f5", 1, at[4], "-999")]
    feed = spark.createDataFrame([(f, n, t, f"A1,20150101,TAVG,{v}") for f, n, t, v in lines], "file_name string, line_no long, arrived_at timestamp, line string")
    history = reading_history(inputs.readings, feed).orderBy(F.asc_nulls_first("valid_from")).collect()
    assert [(r["value"], r["source"], r["valid_from"], r["valid_to"]) for r in history] == [
        (10.0, "readings", None, at[1]), (20.0, "feed", at[1], at[2]), (10.0, "feed", at[2], at[4]), (-999.0, "feed", at[4], None),
    ]


def test_only_failed_readings_that_matter_are_listed(spark):
    inputs = made_up_inputs(spark, [
        ("A1", "20150101", "TAVG", "10", "X"), ("A1", "20150101", "TAVG", "20", " "),
        ("A1", "20150102", "PRCP", "10", "X"), ("A1", "20150103", "TMAX", "30", None), ("A1", "20150103", "TMIN", "10", "X"),
        ("B2", "20150104", "TAVG", "10", "X"),
    ])
    rows = {r["day_key"]: (r["temperature"], r["condition"], r["clean_temperature"], r["clean_condition"]) for r in quality_flag_impact(inputs).collect()}
    assert rows == {"20150101": (12.0, "Sunny", 24.0, "Sunny"), "20150102": (None, "Rain", None, "Sunny")}


def test_unseen_stations_are_predicted_from_their_location(spark, mid_dir, scratch):
    rows = location_model.run_learn_temperature_from_location(spark, mid_dir, scratch).toPandas()
    assert rows["predicted"].notna().all()
    assert ((rows["predicted"] - rows["actual"]) ** 2).mean() ** 0.5 <= rows["actual"].std() / 2
    assert spark.read.parquet(f"{scratch}/places").where("predicted is null").isEmpty()
