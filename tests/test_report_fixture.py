"""The report on the hand-made fixture, value by value."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from farcast.plans import report as rp
from farcast.plans import report_jobs
from farcast.settings import DEFAULT_SETTINGS
from tests.fixtures import EXPECTED_30200920, write_tables


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def test_every_place_matches_the_worked_values(spark, fixture_dir):
    inputs = rp.load_inputs(spark, fixture_dir)
    rows = {r["place"]: r for r in rp.daily_report(inputs, dt.date(3020, 9, 20)).collect()}
    assert set(rows) == set(EXPECTED_30200920)
    for place, (source, cond, temp, pressure, humidity, hhmm) in EXPECTED_30200920.items():
        r = rows[place]
        assert r["temp_source"] == source, place
        assert r["condition"] == cond, place
        assert round(r["temperature"], 2) == pytest.approx(temp), place
        assert round(r["pressure_pa"], 2) == pytest.approx(pressure), place
        assert r["humidity"] == humidity, place
        assert r["report_time"] == f"3020-09-20 {hhmm}:00", place
        assert r["report_date"] == dt.date(3020, 9, 20)


def test_snow_depth_only_setting_turns_snowfall_days_into_rain(spark, fixture_dir):
    settings = dataclasses.replace(DEFAULT_SETTINGS, snow_elements=("SNWD",))
    inputs = rp.load_inputs(spark, fixture_dir)
    rows = {r["place"]: r["condition"] for r in rp.daily_report(inputs, "30200920", settings).collect()}
    assert rows["Dogwood"] == rows["Elm"] == rows["Fir"] == "Rain"
    assert rows["Cedar"] == "Snow"


def test_leap_day_falls_back_to_imputation(spark, fixture_dir):
    inputs = rp.load_inputs(spark, fixture_dir)
    rows = rp.daily_report(inputs, "30200229").collect()
    assert len(rows) == 9
    assert {r["temp_source"] for r in rows} == {"imputed"}
    assert {r["condition"] for r in rows} == {"Sunny"}


def test_report_line_layout(spark, fixture_dir):
    lines = dict(report_jobs.run_report_lines(spark, fixture_dir, "30200920").collect())
    assert lines["Alder"] == (
        "Alder|51.75,-1.26,35.00 mts|T.A.3020-09-20 08:44:00|Rain|15.36 Celsius|100779.34 hPa|66.00 Percent"
    )


def test_published_sample_line(spark):
    """The published sample line, with its time and humidity supplied."""
    row = [("Hobbiton", dt.date(3020, 9, 20), "3020-09-20 00:16:00", 51.75202, -1.25772, 35.0, "Rain", 15.36, 100779.34, 80.0)]
    df = spark.createDataFrame(
        row,
        "place string, report_date date, report_time string, latitude double, longitude double, "
        "elevation double, condition string, temperature double, pressure_pa double, humidity double",
    )
    line = rp.report_lines(df).first()["line"]
    assert line == (
        "Hobbiton|51.75,-1.26,35.00 mts|T.A.3020-09-20 00:16:00|Rain|15.36 Celsius|100779.34 hPa|80.00 Percent"
    )


def test_write_report_refuses_an_existing_folder(spark, fixture_dir, scratch):
    target = f"{scratch}/lines"
    back = report_jobs.run_write_report(spark, fixture_dir, "30200920", out_dir=target)
    assert back.count() == 9
    with pytest.raises(Exception):
        report_jobs.run_write_report(spark, fixture_dir, "30200920", out_dir=target)
    assert spark.read.text(target).count() == 9


def test_daily_report_job_writes_lines_and_quarantine(spark, fixture_dir, scratch):
    report = report_jobs.run_daily_report(spark, fixture_dir, "30200920", out_dir=scratch)
    assert report.count() == 9
    assert spark.read.text(f"{scratch}/lines").count() == 9
    assert spark.read.parquet(f"{scratch}/pressure_quarantine").count() == 0
    with pytest.raises(FileExistsError):
        report_jobs.run_daily_report(spark, fixture_dir, "30200920", out_dir=scratch)
