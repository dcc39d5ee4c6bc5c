"""The daily report from text files equals the one from the tables they were written from."""

from __future__ import annotations

import os

import pytest

from farcast import tables
from farcast.plans.report_jobs import report_from_files, run_daily_report
from farcast.sources.files import numbered_lines


def write_lines(folder: str, name: str, lines: list[str], parts: int) -> str:
    """A folder of parts whose names are in the order of their lines."""
    os.makedirs(f"{folder}/{name}")
    size = -(-len(lines) // parts)
    for part in range(parts):
        with open(f"{folder}/{name}/part-{part:03d}.txt", "w", encoding="utf-8", newline="") as file:
            file.writelines(line.rstrip("\r") + "\n" for line in lines[part * size : (part + 1) * size])
    return f"{folder}/{name}"


def as_csv(values: tuple) -> str:
    return ",".join("" if v is None else f'"{v}"' if "," in v else v for v in values)


@pytest.fixture()
def source_files(spark, small_dir, scratch):
    readings = tables.readings(spark, small_dir).orderBy("seq").drop("seq").collect()
    stations = tables.station_catalog(spark, small_dir).orderBy("line_no").collect()
    places = tables.place_list(spark, small_dir).orderBy("line_no").collect()
    return (
        write_lines(scratch, "readings", [as_csv(r) for r in readings], 3),
        write_lines(scratch, "stations", [r["line"] for r in stations], 2),
        write_lines(scratch, "places", [r["line"] for r in places], 1),
    )


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_from_files_equals_the_report_from_tables(spark, small_dir, source_files):
    expected = run_daily_report(spark, small_dir)
    report = report_from_files(spark, *source_files)
    assert rows_of(report) == rows_of(expected)
    two = [r["place"] for r in expected.select("place").orderBy("place").limit(2).collect()]
    chosen = report_from_files(spark, *source_files, places=[*two, two[0]])
    assert rows_of(chosen) == rows_of(expected.where(expected["place"].isin(two)))


def test_a_place_missing_from_the_list_fails(spark, small_dir):
    with pytest.raises(ValueError, match="Nowhere"):
        run_daily_report(spark, small_dir, places=["Nowhere"])


def test_lines_are_numbered_in_file_order(spark, scratch):
    path = write_lines(scratch, "lines", [f"line {i:05d}" for i in range(5000)], 4)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = [r["line"] for r in numbered_lines(spark, path).orderBy("number").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [f"line {i:05d}" for i in range(5000)]
