"""Physical plan shape of the report: one pushed-down scan, partial aggregation, no Python."""

from __future__ import annotations

import contextlib
import io

from farcast.operators.first import first_reading
from farcast.plans import report as rp
from farcast import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_report_scans_readings_once_with_the_day_pushed_down(spark, mid_dir):
    plan = plan_text(rp.report_for_date(rp.load_inputs(spark, mid_dir), "30200920"))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "readings.parquet" in block]
    assert len(scans) == 1
    assert "EqualTo(rec_date,20150920)" in scans[0]
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_first_reading_aggregates_before_the_shuffle(spark, mid_dir):
    plan = plan_text(first_reading(tables.readings(spark, mid_dir)))
    assert "partial_min_by" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def _rows(df, keys):
    return sorted(df.collect(), key=lambda r: tuple(str(r[k]) for k in keys))


def test_requested_reports_are_the_same_without_broadcasts(spark, mid_dir):
    from farcast.plans import many_dates

    keys = ["request_id", "place"]
    broadcast = many_dates.run_requested_reports(spark, mid_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _rows(many_dates.run_requested_reports(spark, mid_dir), keys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert _rows(broadcast, keys) == shuffled


def test_nearest_station_matches_brute_force(spark, mid_dir):
    """Every place's nearest station against a full distance scan of the catalogue."""
    import math

    from farcast.plans import models
    from farcast.sources.catalog import scan_stations
    from farcast.sources.places import report_places, scan_places

    got = {r["place"]: (r["stn_id"], r["distance_km"]) for r in models.run_nearest_station_match(spark, mid_dir).collect()}
    places = report_places(scan_places(tables.place_list(spark, mid_dir))).collect()
    stations = [
        s for s in scan_stations(tables.station_catalog(spark, mid_dir)).collect()
        if s["latitude"] is not None and s["longitude"] is not None and abs(s["latitude"]) <= 90
    ]

    def km(a_lat, a_lon, b_lat, b_lon):
        p1, p2 = math.radians(a_lat), math.radians(b_lat)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    want = {}
    for p in places:
        if p["latitude"] is None or p["longitude"] is None or abs(p["latitude"]) > 90:
            continue
        best = min(stations, key=lambda s: (km(p["latitude"], p["longitude"], s["latitude"], s["longitude"]), s["stn_id"], s["line_no"]))
        want[p["place"]] = (best["stn_id"], km(p["latitude"], p["longitude"], best["latitude"], best["longitude"]))
    assert set(got) == set(want)
    for place, (stn, d) in want.items():
        assert math.isclose(got[place][1], d, rel_tol=1e-9, abs_tol=1e-9), place
        assert got[place][0] == stn, place


def test_window_reports_never_shuffle_the_date_grid(spark, mid_dir):
    """The window grid is joined per baseline day key and expanded by a broadcast calendar."""
    from farcast.plans import many_dates

    plan = plan_text(many_dates.backfill_frame(spark, mid_dir))
    shuffles = [
        block for block in plan.split("\n\n")
        if block.split("\n", 1)[0].rstrip().endswith(") Exchange") and "hashpartitioning(" in block
    ]
    assert shuffles and not any("report_date" in block for block in shuffles)
    assert "BroadcastExchange" in plan
