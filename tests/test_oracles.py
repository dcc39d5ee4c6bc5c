"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from farcast.operators import sql as osql
from farcast.plans import analytics, feed, many_dates, models, refresh, report_jobs, sql as psql, table_jobs
from farcast.streaming import feed_stream, request_stream
from farcast.sources import sql as ssql

TABLES = ("readings", "reading_feed", "station_catalog", "place_list", "report_requests")

# name: (job, reference SQL, key columns)
CASES = {
    "scan_places": (table_jobs.run_scan_places, ssql.SCAN_PLACES_SQL, ["line_no"]),
    "drop_header_lines": (table_jobs.run_drop_header_lines, ssql.DROP_HEADER_LINES_SQL, ["line_no"]),
    "scan_stations": (table_jobs.run_scan_stations, ssql.SCAN_STATIONS_SQL, ["line_no"]),
    "scan_observations": (table_jobs.run_scan_observations, ssql.SCAN_OBSERVATIONS_SQL, ["file_name", "line_no", "stn_id", "value"]),
    "clean_readings": (table_jobs.run_clean_readings, ssql.CLEAN_READINGS_SQL, ["seq"]),
    "invalid_readings": (lambda s, d: table_jobs.run_invalid_readings(s, d, out_dir=None), ssql.INVALID_READINGS_SQL, ["seq"]),
    "station_day_wide": (lambda s, d: table_jobs.run_station_day_wide(s, d), osql.STATION_DAY_WIDE_SQL, ["stn_id", "rec_date"]),
    "parse_report_dates": (table_jobs.run_parse_report_dates, ssql.PARSE_REPORT_DATES_SQL, ["request_id"]),
    "sample_report_dates": (table_jobs.run_sample_report_dates, ssql.SAMPLE_REPORT_DATES_SQL, ["request_id"]),
    "first_reading": (table_jobs.run_first_reading, osql.FIRST_READING_SQL, ["stn_id", "rec_date", "element"]),
    "place_stations": (table_jobs.run_place_stations, osql.PLACE_STATIONS_SQL, ["place", "stn_id"]),
    "pivot_elements": (report_jobs.run_pivot_elements, osql.PIVOT_ELEMENTS_SQL, ["place"]),
    "keep_unobserved_places": (report_jobs.run_keep_unobserved_places, osql.KEEP_UNOBSERVED_PLACES_SQL, ["place"]),
    "place_observations": (report_jobs.run_place_observations, osql.PLACE_OBSERVATIONS_SQL, ["place", "seq"]),
    "unmatched_places": (table_jobs.run_unmatched_places, osql.UNMATCHED_PLACES_SQL, ["place"]),
    "catalog_conflicts": (table_jobs.run_catalog_conflicts, osql.CATALOG_CONFLICTS_SQL, ["kind", "key_value"]),
    "place_duplicates": (table_jobs.run_place_duplicates, osql.PLACE_DUPLICATES_SQL, ["place"]),
    "reading_conflicts": (table_jobs.run_reading_conflicts, osql.READING_CONFLICTS_SQL, ["stn_id", "rec_date", "element"]),
    "attach_location": (table_jobs.run_attach_location, osql.ATTACH_LOCATION_SQL, ["request_id"]),
    "daily_report": (lambda s, d: report_jobs.run_report_frame(s, d).where("pressure_ok").select(
        "place", "report_date", "report_time", "latitude", "longitude", "elevation", "condition",
        "temperature", "temp_source", "pressure_pa", "humidity"), psql.DAILY_REPORT_SQL, ["place"]),
    "baseline_date": (table_jobs.run_baseline_date, psql.BASELINE_DATE_SQL, ["request_id"]),
    "warming_phase": (table_jobs.run_warming_phase, psql.WARMING_PHASE_SQL, ["request_id"]),
    "impact_months": (table_jobs.run_impact_months, psql.IMPACT_MONTHS_SQL, ["request_id"]),
    "temperature_fallback": (table_jobs.run_temperature_fallback, psql.TEMPERATURE_FALLBACK_SQL, ["stn_id", "rec_date"]),
    "classify_condition": (table_jobs.run_classify_condition, psql.CLASSIFY_CONDITION_SQL, ["stn_id", "rec_date"]),
    "rescale_extremes": (table_jobs.run_rescale_extremes, psql.RESCALE_EXTREMES_SQL, ["stn_id", "rec_date"]),
    "monthly_station_climate": (analytics.run_monthly_station_climate, psql.MONTHLY_STATION_CLIMATE_SQL, ["stn_id", "month"]),
    "station_coverage": (analytics.run_station_coverage, psql.STATION_COVERAGE_SQL, ["stn_id", "element"]),
    "request_summary": (analytics.run_request_summary, psql.REQUEST_SUMMARY_SQL, ["month", "status", "phase"]),
    "impute_temperature": (report_jobs.run_impute_temperature, psql.IMPUTE_TEMPERATURE_SQL, ["place"]),
    "barometric_pressure": (report_jobs.run_barometric_pressure, psql.BAROMETRIC_PRESSURE_SQL, ["place"]),
    "validate_pressure": (report_jobs.run_validate_pressure, psql.VALIDATE_PRESSURE_SQL, ["place"]),
    "progressive_warming": (report_jobs.run_progressive_warming, psql.PROGRESSIVE_WARMING_SQL, ["place"]),
    "fill_humidity": (report_jobs.run_fill_humidity, psql.FILL_HUMIDITY_SQL, ["place"]),
    "assign_time_of_day": (report_jobs.run_assign_time_of_day, psql.ASSIGN_TIME_OF_DAY_SQL, ["place"]),
    "era_timestamp": (report_jobs.run_era_timestamp, psql.ERA_TIMESTAMP_SQL, ["place"]),
    "progressive_daily_report": (report_jobs.run_progressive_daily_report, psql.PROGRESSIVE_DAILY_REPORT_SQL, ["place"]),
    "hottest_places": (report_jobs.run_hottest_places, psql.HOTTEST_PLACES_SQL, ["rank"]),
    "sampled_date_report": (report_jobs.run_sampled_date_report, psql.SAMPLED_DATE_REPORT_SQL, ["place"]),
    "format_measures": (report_jobs.run_format_measures, psql.FORMAT_MEASURES_SQL, ["place"]),
    "report_lines": (report_jobs.run_report_lines, psql.REPORT_LINES_SQL, ["place"]),
    "report_backfill": (many_dates.run_report_backfill, psql.REPORT_BACKFILL_SQL, ["place", "report_date"]),
    "condition_calendar": (many_dates.run_condition_calendar, psql.CONDITION_CALENDAR_SQL, ["report_date", "condition", "temp_source"]),
    "place_history_report": (many_dates.run_place_history_report, psql.PLACE_HISTORY_REPORT_SQL, ["report_date"]),
    "requested_reports": (many_dates.run_requested_reports, psql.REQUESTED_REPORTS_SQL, ["request_id", "place"]),
    "stream_report_requests": (request_stream.run_stream_report_requests, psql.REQUESTED_REPORTS_SQL, ["request_id", "place"]),
    "place_day_weather": (many_dates.run_place_day_weather, psql.PLACE_DAY_WEATHER_SQL, ["place", "day_key"]),
    "observations_on_date": (table_jobs.run_observations_on_date, psql.OBSERVATIONS_ON_DATE_SQL, ["seq"]),
    "select_readings": (report_jobs.run_select_readings, psql.SELECT_READINGS_SQL, ["seq"]),
    "apply_warming": (table_jobs.run_apply_warming, psql.APPLY_WARMING_SQL, ["stn_id", "rec_date"]),
    "load_readings": (table_jobs.run_load_readings, psql.LOAD_READINGS_SQL, ["seq"]),
    "learn_tavg_from_extremes": (models.run_learn_tavg_from_extremes, psql.LEARN_TAVG_FROM_EXTREMES_SQL, ["n"]),
    "impute_tavg_learned": (models.run_impute_tavg_learned, psql.IMPUTE_TAVG_LEARNED_SQL, ["stn_id", "rec_date"]),
    "nearest_station_match": (models.run_nearest_station_match, psql.NEAREST_STATION_MATCH_SQL, ["place"]),
    "station_identity_groups": (models.run_station_identity_groups, psql.STATION_IDENTITY_GROUPS_SQL, ["stn_id"]),
    "ingest_reading_feed": (feed.run_ingest_reading_feed, psql.INGEST_READING_FEED_SQL, ["stn_id", "rec_date", "element"]),
    "stream_reading_feed": (feed_stream.run_stream_reading_feed, psql.INGEST_READING_FEED_SQL, ["stn_id", "rec_date", "element"]),
    "feed_lateness_daily": (feed_stream.run_feed_lateness_daily, psql.FEED_LATENESS_DAILY_SQL, ["arrival_day"]),
    "refresh_reports_on_late_readings": (refresh.run_refresh_reports_on_late_readings, psql.REFRESH_REPORTS_ON_LATE_READINGS_SQL, ["request_id", "place"]),
    "report_run_comparison": (feed.run_report_run_comparison, psql.REPORT_RUN_COMPARISON_SQL, ["place"]),
    "report_grid": (table_jobs.run_report_grid, psql.REPORT_GRID_SQL, ["place", "report_date"]),
    "report_records": (report_jobs.run_report_records, psql.REPORT_RECORDS_SQL, ["place"]),
    "write_report": (report_jobs.run_write_report, psql.WRITE_REPORT_SQL, ["value"]),
    "station_day_anomalies": (analytics.run_station_day_anomalies, psql.STATION_DAY_ANOMALIES_SQL, ["stn_id", "rec_date"]),
    "feed_corrections": (feed.run_feed_corrections, psql.FEED_CORRECTIONS_SQL, ["stn_id", "rec_date", "element"]),
    "report_drift_by_month": (many_dates.run_report_drift_by_month, psql.REPORT_DRIFT_BY_MONTH_SQL, ["place", "month"]),
}

# Jobs over the whole warming window are compared on one folder only, to keep the suite short.
ONE_FOLDER = {"report_backfill", "condition_calendar", "refresh_reports_on_late_readings", "report_drift_by_month"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        if b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _plain(v):
    if isinstance(v, dict):
        return tuple(v.values())
    if isinstance(v, tuple):
        return tuple(v)
    if isinstance(v, pd.Timestamp) and v.tz is not None:
        return v.tz_convert("UTC").tz_localize(None)
    return v


def normalise(df: pd.DataFrame, keys) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    df = df.apply(lambda col: col.map(_plain))
    for c in df.columns:
        df[c] = [v.date() if hasattr(v, "date") and hasattr(v, "hour") and v.hour == 0 and v.minute == 0 and (c.endswith("date") or c.endswith("_day")) else v for v in df[c]]
    df = df.sort_values(keys, key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)
    return [tuple(r) for r in df.itertuples(index=False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    if name in ONE_FOLDER and folder != "sf0.01":
        pytest.skip("compared on sf0.01 only")
    job, sql, keys = CASES[name]
    path = os.path.join(data_root, folder)
    got = job(spark, path).toPandas()
    want = duck(path).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got, keys), normalise(want, keys)
    assert len(g) == len(w), (len(g), len(w))
    for rg, rw in zip(g, w):
        assert all(same(x, y) for x, y in zip(rg, rw)), (rg, rw)
