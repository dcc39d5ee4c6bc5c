"""Refresh requested reports after late readings arrive.

Only report rows whose place and baseline day received a valid feed line are recomputed.
They read the merged readings, where each station-day-element has one value; among a
place's stations the smallest station id wins. Their new versions are merged into the
report table in place of the old ones, rewriting only the report-date partitions involved;
the other rows of these partitions are copied as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import baseline_day_key
from farcast.operators.pivot import fold_to_places, merged_station_first
from farcast.plans import report as rp
from farcast.plans.feed import ingest_feed
from farcast.plans.many_dates import (
    ANSWER_SCHEMA,
    PLACE_DAY_SCHEMA,
    REQUEST_COLUMNS,
    for_each_request,
    materialise_place_days,
    read_answers,
    report_from_grid,
    shared_grid,
    write_request_outputs,
)
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.workspace import new_run_dir


def touched_place_days(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """(place, rec_date) pairs that some valid feed line reached through a matched station."""
    station_days = lines.where(F.col("reason").isNull()).select("stn_id", "rec_date").distinct()
    return station_days.join(matches.select("place", "stn_id").distinct(), "stn_id").select(
        "place", "rec_date"
    ).distinct()


def refreshed_values(
    merged: DataFrame, touched: DataFrame, matches: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The touched place-days with their values in the merged table, null where it has none.

    Only the station-days of touched places are folded, all stations of such a place included.
    """
    name_days = touched.join(matches.select("place", "name").distinct(), "place").select("name", "rec_date").distinct()
    station_days = name_days.join(matches.select("name", "stn_id").distinct(), "name").select("stn_id", "rec_date")
    needed = merged.join(station_days, ["stn_id", "rec_date"], "left_semi")
    new = fold_to_places(merged_station_first(needed, settings), matches, settings)
    return touched.join(new, ["place", "rec_date"], "left")


def merge_refreshed(
    answers: str, grid: DataFrame, values: DataFrame, root: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> None:
    """Recompute the answers of the place-days in values and put them in place of the old ones.

    grid is the shared grid of the requests. The recomputed answers and their dates are
    written below root first, so that only the partitions of these dates are read and
    replaced. An answer that lost its valid pressure stays in the table, flagged as such.
    """
    spark, columns = values.sparkSession, [*REQUEST_COLUMNS, "pressure_ok"]
    day = baseline_day_key(F.col("report_date"), settings)
    late = grid.withColumn("rec_date", day).join(values, ["place", "rec_date"])
    sinks.replace_table(for_each_request(rp.derive_report(late, settings)), f"{root}/answers_refreshed")
    new = spark.read.schema(ANSWER_SCHEMA).parquet(f"{root}/answers_refreshed")
    sinks.replace_table(new.select("report_date").distinct(), f"{root}/touched_dates")
    dates = spark.read.schema("report_date date").parquet(f"{root}/touched_dates")
    old = spark.read.schema(ANSWER_SCHEMA).parquet(answers).join(dates, "report_date", "left_semi")
    kept = old.withColumn("rec_date", day).join(values, ["place", "rec_date"], "left_anti")
    sinks.replace_partitions(kept.select(*columns).unionByName(new.select(*columns)), answers, "report_date")


def run_refresh_reports_on_late_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Answer the requests, ingest the feed, then merge refreshed rows into the answers."""
    root = out_dir or new_run_dir(spark, "refresh-reports")
    inputs = rp.load_inputs(spark, data_dir)
    requests = tables.report_requests(spark, data_dir)
    values = materialise_place_days(spark, inputs, f"{root}/place_days", settings)
    reports = f"{root}/reports"
    grid, quarantine = shared_grid(requests, inputs.places, settings)
    write_request_outputs(for_each_request(report_from_grid(grid, values, settings)), quarantine, reports)

    store = ingest_feed(spark, inputs.readings, tables.reading_feed(spark, data_dir), f"{root}/feed", settings)
    sinks.replace_table(touched_place_days(store.current_lines(), inputs.matches), f"{root}/touched")
    touched = spark.read.schema("place string, rec_date string").parquet(f"{root}/touched")
    sinks.replace_table(refreshed_values(store.merged(), touched, inputs.matches, settings), f"{root}/place_days_refreshed")
    fresh = spark.read.schema(PLACE_DAY_SCHEMA).parquet(f"{root}/place_days_refreshed")
    merge_refreshed(f"{reports}/answers", grid, fresh, root, settings)
    return read_answers(spark, f"{reports}/answers")
