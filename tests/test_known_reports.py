"""Reports as known at an earlier time against a replay of the feed, and silences against a loop."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from farcast import tables
from farcast.operators.pivot import fold_to_places, merged_station_first
from farcast.plans import feed, many_dates, report as rp
from farcast.plans.known_reports import KNOWN_COLUMNS, place_day_versions, reports_as_known
from farcast.streaming import silence_stream

DAY = dt.timedelta(days=1)


def test_reports_as_known_match_a_replay_of_the_feed(spark, small_dir):
    inputs, delivered = rp.load_inputs(spark, small_dir), tables.reading_feed(spark, small_dir)
    arrivals = [r[0] for r in delivered.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    times = [arrivals[0] - DAY, arrivals[len(arrivals) // 2], arrivals[-1]]
    first, last = dt.date(3020, 1, 1), dt.date(3020, 12, 31)
    dates = [(first + i * DAY).strftime("%Y%m%d") for i in range(0, (last - first).days, 5)]
    rows = [(1000 * t + d, time, date, None, time) for t, time in enumerate(times) for d, date in enumerate(dates)]
    rows += [(1, times[0], "30201301", None, times[0]), (2, times[0], None, "Nowhere at all", times[0])]
    requests = spark.createDataFrame(rows[:-2], "request_id long, requested_at timestamp, report_date string, place string, known_at timestamp")
    faulty = spark.createDataFrame([(r[0] + 9000, *r[1:]) for r in rows[-2:]], requests.schema)
    frame, quarantine = reports_as_known(inputs, delivered, requests.unionByName(faulty))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["invalid_date", "unknown_place"]
    found = frame.where("pressure_ok").select(*KNOWN_COLUMNS).cache()
    values = []
    for t, time in enumerate(times):
        merged = feed.merged_readings(inputs.readings, delivered.where(F.col("arrived_at") <= F.lit(time)))
        known = fold_to_places(merged_station_first(merged), inputs.matches)
        asked = requests.where(F.col("known_at") == F.lit(time))
        grid, _ = many_dates.request_grid(asked, inputs.places, keep=("known_at",))
        replayed = many_dates.report_from_grid(grid, known).where("pressure_ok").select(*KNOWN_COLUMNS)
        values.append(sorted(tuple(r) for r in replayed.collect()))
        assert sorted(tuple(r) for r in found.where(F.col("known_at") == F.lit(time)).collect()) == values[-1]
    assert len({str([(r[1], r[3], r[9]) for r in rows]) for rows in values}) > 1


def test_versions_of_a_day_read_the_history_once(spark, capsys):
    # Made-up periods: station A is corrected once, B only ever has what A lacks or hides.
    later = dt.datetime(2015, 3, 1)
    history = spark.createDataFrame(
        [("A", "20150101", "TMAX", 10.0, None, later), ("A", "20150101", "TMAX", -999.0, later, None), ("B", "20150101", "TMAX", 30.0, None, None), ("B", "20150101", "PRCP", 4.0, later, None)],
        "stn_id string, rec_date string, element string, value double, valid_from timestamp, valid_to timestamp",
    )
    matches = spark.createDataFrame([(p, "OAK", s) for p in ("Ford", "Hill") for s in ("A", "B")], "place string, name string, stn_id string")
    versions = place_day_versions(history, matches)
    versions.explain()
    assert len(re.findall(r"Scan[^\n]*valid_from", capsys.readouterr().out)) == 1
    found = sorted((r["place"], r["since"] >= later, r["until"] <= later, r["tmax"], r["prcp"]) for r in versions.collect())
    assert found == [(p, *v) for p in ("Ford", "Hill") for v in ((False, True, 10.0, None), (True, False, None, 4.0))]
    once = place_day_versions(history, matches, by_name=True).collect()
    assert sorted((r["name"], r["tmax"] or 0, r["prcp"] or 0) for r in once) == [("OAK", 0, 4.0), ("OAK", 10.0, 0)]


def test_places_with_one_station_name_and_without_any_are_answered(spark):
    # Made-up station, places, readings and requests.
    at = dt.datetime(2015, 3, 1)
    inputs = rp.parsed_inputs(
        spark.createDataFrame([(1, "20150101", "A", "TMAX", "10")], "seq long, rec_date string, stn_id string, element string, value string"),
        spark.createDataFrame([(1, f"{'A':<11} {10:8.4f} {10:9.4f} {10:6.1f}    OAK")], "line_no long, line string"),
        spark.createDataFrame(list(enumerate(("OAK,Ford,1,1,5", "OAK,Hill,2,2,5", ",Moor,3,3,5", "ELM,Tarn,4,4,5"))), "line_no long, line string"),
    )
    delivered = spark.createDataFrame([("f", 1, at, "A,20150101,TMAX,20")], "file_name string, line_no long, arrived_at timestamp, line string")
    rows = [(1, at, "30200101", None, at - DAY), (2, at, "30200101", "Hill", at), (3, at, "30200102", "Hill", at)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, report_date string, place string, known_at timestamp")
    frame, _ = reports_as_known(inputs, delivered, requests)
    found = {(r["request_id"], r["place"]): (r["temp_source"], r["tmax"]) for r in frame.collect()}
    assert {k: tmax for k, (_, tmax) in found.items()} == {
        (1, "Ford"): 10.0, (1, "Hill"): 10.0, (1, "Moor"): None, (1, "Tarn"): None, (2, "Hill"): 20.0, (3, "Hill"): None,
    }
    assert {k for k, (source, _) in found.items() if source == "imputed"} == {(1, "Moor"), (1, "Tarn"), (3, "Hill")}


def plain_silences(delivered) -> set:
    now, times, found = delivered.agg(F.max("arrived_at")).first()[0], {}, set()
    for r in feed.classified_lines(delivered).where("reason is null").select("stn_id", "arrived_at").distinct().collect():
        times.setdefault(r["stn_id"], []).append(r["arrived_at"])
    for stn_id, arrivals in times.items():
        arrivals = [*sorted(arrivals), None]
        for one, after in zip(arrivals, arrivals[1:]):
            if (after or now) - one > 30 * DAY:
                found.add((stn_id, one, after, ((after or now) - one).days))
    return found


def test_silences_match_a_loop_for_any_order_of_files(spark, small_dir, scratch):
    delivered = tables.reading_feed(spark, small_dir)
    group = F.pmod(F.xxhash64("file_name"), F.lit(4))
    for at, part in enumerate((2, 0, 3, 1, 2)):
        # One part comes twice, and the stream stops and restarts for each.
        delivered.where(group == part).coalesce(1).write.parquet(f"{scratch}/landing/{at}")
        silence_stream.start_silence_stream(spark, f"{scratch}/landing", f"{scratch}/state", file_glob="*.parquet").awaitTermination()
        so_far = plain_silences(spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/landing"))
        assert {tuple(r) for r in silence_stream.read_silences(spark, f"{scratch}/state").collect()} == so_far
    assert so_far == plain_silences(delivered) and so_far
