"""Column functions: values, dates, the warming window, draws, measures and formatting."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farcast.functions.dates import (
    baseline_day_key,
    date_status,
    elapsed_months,
    impact_months,
    months_to_boundary,
    parse_yyyymmdd,
    warming_phase,
)
from farcast.functions.draws import place_draw, request_date_draw, run_date
from farcast.functions.formatting import two_decimals
from farcast.functions.measures import final_temperature, pressure_ok, pressure_pa, rescale
from farcast.functions.values import value_num


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_reading_values(spark):
    # Made-up raw values covering padded, signed and unusable text.
    cases = {
        " 42": 42.0, "+015": 15.0, "0042": 42.0, "-0": 0.0, "12.5": 12.5, "-999": -999.0,
        "-9999": -9999.0, "99999": 99999.0, "NaN": None, "T": None, "1,5": None, "1O2": None,
        "٣٤": None, "2.5.1": None, "": None, " ": None, "42.": None, "1e5": None, "1d": None,
    }
    got = one_col(spark, [(k,) for k in cases], "v string", value_num(F.col("v")))
    assert got == list(cases.values())
    assert math.copysign(1.0, got[3]) == 1.0
    assert one_col(spark, [(None,)], "v string", value_num(F.col("v"))) == [None]


def test_report_date_status(spark):
    cases = {
        "30200229": ("ok", dt.date(3020, 2, 29)), "30210229": ("invalid", None),
        "3020-09-20": ("invalid", None), "30201301": ("invalid", None), "30200931": ("invalid", None),
        " 30200920": ("invalid", None), "3020920": ("invalid", None), "": ("invalid", None),
        "yesterday": ("invalid", None), None: ("missing", None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select(date_status(F.col("s")), parse_yyyymmdd(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == list(cases.values())


CALENDAR = [
    ("30170923", "before", 12, 0, 0),
    ("30180922", "before", 0, 0, 0),
    ("30180923", "during", 36, 36, 0),
    ("30180924", "during", 36, 36, 0),
    ("30180930", "during", 35, 35, 0),
    ("30190323", "during", 30, 30, 6),
    ("30200229", "during", 19, 19, 17),
    ("30200920", "during", 12, 12, 23),
    ("30210928", "during", 0, 0, 36),
    ("30210929", "during", 0, 0, 36),
    ("30210930", "after", 0, 36, 36),
    ("30220228", "after", 5, 36, 36),
]


def test_warming_calendar(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR], "s string").select(
        parse_yyyymmdd(F.col("s")).alias("d")
    )
    d = F.col("d")
    rows = df.select(warming_phase(d), months_to_boundary(d), impact_months(d), elapsed_months(d)).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in CALENDAR]


def test_baseline_day_key_changes_only_the_year(spark):
    rows = one_col(
        spark, [(dt.date(3020, 10, 10),), (dt.date(3020, 2, 29),)], "d date", baseline_day_key(F.col("d"))
    )
    assert rows == ["20151010", "20150229"]


def test_draws_are_seeded_hashes(spark):
    import hashlib

    df = spark.createDataFrame([("Ivy", dt.date(3020, 9, 20))], "place string, d date")
    got = df.select(place_draw("temp", 20, F.col("place"), F.col("d"))).first()[0]
    want = int(hashlib.md5(b"42|temp|Ivy|30200920").hexdigest()[:8], 16) % 20
    assert got == want == 5
    rid = spark.createDataFrame([(0,), (7,)], "request_id bigint")
    dates = [r[0] for r in rid.select(request_date_draw(F.col("request_id"))).collect()]
    assert dates == [run_date(0), run_date(7)]
    assert all(dt.date(3018, 9, 23) <= x < dt.date(3021, 9, 29) for x in dates)


def test_warming_then_rescale(spark):
    # No double warms to exactly 50: 41.666666666666664 warms just below it and stays,
    # the next double up warms just above it and is divided.
    rows = one_col(
        spark, [(-41.0,), (-42.0,), (450.0,), (41.666666666666664,), (41.66666666666667,), (-9999.0,)],
        "t double", final_temperature(F.col("t")),
    )
    assert [round(x, 6) for x in rows] == [-49.2, -5.04, 54.0, 50.0, 5.0, -1199.88]


def test_rescale_limit_is_strict(spark):
    rows = one_col(spark, [(50.0,), (-50.0,), (50.5,), (-50.5,)], "t double", rescale(F.col("t")))
    assert rows == [50.0, -50.0, 5.05, -5.05]


def test_pressure_cases(spark):
    df = spark.createDataFrame(
        [(0.0, 15.0), (-50.0, 24.0), (35.0, 15.36), (35.0, -1199.88), (45000.0, 15.0), (None, 15.0)],
        "h double, t double",
    )
    rows = df.select(pressure_pa(F.col("h"), F.col("t")).alias("p")).select("p", pressure_ok(F.col("p"))).collect()
    assert round(rows[0][0], 2) == 101325.00 and rows[0][1]
    assert round(rows[1][0], 2) == 98839.95
    assert round(rows[2][0], 2) == 100779.34
    assert round(rows[3][0], 2) == -31374.67 and not rows[3][1]
    assert math.isnan(rows[4][0]) and not rows[4][1]
    assert rows[5][0] is None and not rows[5][1]


def test_two_decimals_rounds_halves_away_from_zero(spark):
    rows = one_col(
        spark, [(0.125,), (1.005,), (2.675,), (-0.125,), (100779.335,), (None,)], "x double",
        two_decimals(F.col("x"), "hPa"),
    )
    assert rows == ["0.13 hPa", "1.01 hPa", "2.68 hPa", "-0.13 hPa", "100779.34 hPa", ""]


def test_long_chains_form_one_group(spark):
    from farcast.operators.graph import identity_groups

    rows = [(f"id{i:03d}", f"name {i + step}") for i in range(300) for step in (0, 1)]
    groups = identity_groups(spark.createDataFrame(rows, "stn_id string, name string")).collect()
    assert {(r["group_id"], r["group_size"], r["names"]) for r in groups} == {("id000", 300, 301)}


def test_quotes_and_carriage_returns(spark):
    """Made-up lines: a stray quote, a quoted comma, an unclosed quote and two line ends."""
    from farcast.functions.text import csv_fields, drop_trailing_cr

    lines = ['a"b,c,d', 'x,"y,z",w', '"open,b', ',a,,', 'a', '', 'p,"q"r,s']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").orderBy("i")
    fields = [r[0] for r in rows.select(csv_fields(F.col("line"))).collect()]
    assert fields == [['a"b', "c", "d"], ["x", '"y,z"', "w"], ['"open', "b"], ["", "a", "", ""], ["a"], [""], ["p", '"q"r', "s"]]
    kept = spark.createDataFrame([("a\r\r",)], "line string").select(drop_trailing_cr(F.col("line"))).first()[0]
    assert kept == "a\r"


def test_drawn_temperatures_keep_their_degrees_in_tenths(spark, small_dir):
    from dataclasses import replace

    from farcast.plans import report as rp
    from farcast.settings import DEFAULT_SETTINGS

    frame = rp.report_for_date(rp.load_inputs(spark, small_dir), "30200920", replace(DEFAULT_SETTINGS, temperature_unit="tenths"))
    drawn = [r["temperature"] for r in frame.where("temp_source = 'imputed'").collect()]
    assert drawn and all(15 * 1.2 - 1e-9 <= t <= 34 * 1.2 + 1e-9 for t in drawn)


def test_a_bad_day_is_flagged_in_a_short_month(spark):
    """Made-up month of five days, one of them far too hot."""
    from farcast.plans.analytics import station_day_anomalies

    days = [("XX1", f"2015070{i}", t, None, None) for i, t in enumerate((200.0, 205.0, 195.0, 202.0, 450.0), 1)]
    wide = spark.createDataFrame(days, "stn_id string, rec_date string, tavg double, tmax double, tmin double")
    assert [r["rec_date"] for r in station_day_anomalies(wide).collect()] == ["20150705"]
