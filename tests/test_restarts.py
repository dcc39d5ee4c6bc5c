"""Jobs that write: reruns replace, restarts resume, and streams give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from farcast import tables
from farcast.plans import feed, many_dates, refresh, table_jobs
from farcast.plans import report as rp
from farcast.streaming import feed_stream, request_stream


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_backfill_resumes_without_duplicates(spark, small_dir, scratch):
    partial = many_dates.run_report_backfill(spark, small_dir, out_dir=scratch, chunk_days=400, stop_after_chunks=1)
    first_days = partial.select("report_date").distinct().count()
    assert first_days == 400
    done = many_dates.run_report_backfill(spark, small_dir, out_dir=scratch, chunk_days=400)
    again = many_dates.run_report_backfill(spark, small_dir, out_dir=scratch, chunk_days=400)
    expected = many_dates.backfill_frame(spark, small_dir).where("pressure_ok").select(*rp.REPORT_COLUMNS)
    keys = ("place", "report_date")
    assert done.groupBy(*keys).count().where("count > 1").count() == 0
    assert done.select("report_date").distinct().count() == 1103
    assert rows_of(done, *rp.REPORT_COLUMNS) == rows_of(expected, *rp.REPORT_COLUMNS)
    assert again.count() == done.count()


def test_load_readings_rerun_replaces(spark, small_dir, scratch):
    first = table_jobs.run_load_readings(spark, small_dir, out_dir=scratch).count()
    second = table_jobs.run_load_readings(spark, small_dir, out_dir=scratch).count()
    quarantine = spark.read.parquet(f"{scratch}/quarantine").count()
    assert first == second
    assert first + quarantine == tables.readings(spark, small_dir).count()


def test_feed_ingest_is_idempotent_and_matches_the_plan(spark, small_dir, scratch):
    readings, delivered = tables.readings(spark, small_dir), tables.reading_feed(spark, small_dir)
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    once = rows_of(store.merged(), *feed.MERGED_COLUMNS)
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    assert rows_of(store.merged(), *feed.MERGED_COLUMNS) == once
    assert once == rows_of(feed.merged_readings(readings, delivered), *feed.MERGED_COLUMNS)
    quarantine = store.quarantine()
    assert quarantine.count() == quarantine.select("file_name", "line_no").distinct().count()


def split_by_file(spark, source_df, folder, names):
    """Write the rows of each group of delivered files as a separate Parquet file."""
    os.makedirs(folder, exist_ok=True)
    for i, group in enumerate(names):
        part = source_df.where(F.col("file_name").isin(*group))
        part.coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def test_feed_stream_restart_equals_batch_ingest(spark, small_dir, scratch):
    delivered = tables.reading_feed(spark, small_dir)
    files = [r[0] for r in delivered.select("file_name").distinct().orderBy("file_name").collect()]
    landing = f"{scratch}/landing"
    half = max(1, len(files) // 2)
    split_by_file(spark, delivered, landing, [files[:half]])
    readings = tables.readings(spark, small_dir)
    root, checkpoint = f"{scratch}/store", f"{scratch}/checkpoint"
    feed_stream.start_feed_stream(spark, readings, landing, root, checkpoint, file_glob="*.parquet", max_files_per_trigger=1).awaitTermination()
    # The second half arrives later, together with a second delivery of the first file.
    delivered.where(F.col("file_name").isin(*files[half:])).coalesce(1).write.parquet(f"{landing}/part01")
    delivered.where(F.col("file_name") == files[0]).coalesce(1).write.parquet(f"{landing}/part02")
    feed_stream.start_feed_stream(spark, readings, landing, root, checkpoint, file_glob="*.parquet", max_files_per_trigger=1).awaitTermination()
    merged = feed.FeedStore(spark, root).merged()
    assert rows_of(merged, *feed.MERGED_COLUMNS) == rows_of(feed.merged_readings(readings, delivered), *feed.MERGED_COLUMNS)
    quarantine = feed.FeedStore(spark, root).quarantine()
    assert quarantine.count() == quarantine.select("file_name", "line_no").distinct().count()


def test_request_stream_restart_equals_batch_answers(spark, small_dir, scratch):
    requests = tables.report_requests(spark, small_dir)
    landing = f"{scratch}/landing"
    early = F.col("requested_at") < F.lit("2026-07-01").cast("timestamp")
    requests.where(early).coalesce(1).write.parquet(f"{landing}/part00")
    root = f"{scratch}/stream"
    request_stream.start_request_stream(spark, small_dir, landing, root, file_glob="*.parquet").awaitTermination()
    requests.where(~early).coalesce(1).write.parquet(f"{landing}/part01")
    request_stream.start_request_stream(spark, small_dir, landing, root, file_glob="*.parquet").awaitTermination()
    streamed = request_stream.read_stream_answers(spark, root)
    batch = many_dates.run_requested_reports(spark, small_dir, out_dir=f"{scratch}/batch")
    cols = many_dates.REQUEST_COLUMNS
    assert rows_of(streamed, *cols) == rows_of(batch, *cols)
    quarantined = spark.read.parquet(f"{root}/request_quarantine")
    assert quarantined.count() == quarantined.select("request_id").distinct().count()


def test_feed_store_with_station_buckets_gives_the_same_table(spark, small_dir, scratch):
    """Forcing eight station buckets per day changes the layout, not the merged readings."""
    readings, delivered = tables.readings(spark, small_dir), tables.reading_feed(spark, small_dir)
    files = sorted(r["file_name"] for r in delivered.select("file_name").distinct().collect())
    first, rest = delivered.where(F.col("file_name").isin(*files[: len(files) // 2])), delivered
    spark.conf.set(feed.STATION_BUCKETS_CONF, "8")
    try:
        feed.ingest_feed(spark, readings, first, f"{scratch}/buckets")
        bucketed = feed.ingest_feed(spark, readings, rest, f"{scratch}/buckets")
    finally:
        spark.conf.unset(feed.STATION_BUCKETS_CONF)
    plain = feed.ingest_feed(spark, readings, delivered, f"{scratch}/plain")
    assert bucketed.layout()[0] == 8 and plain.layout()[0] == 1
    assert rows_of(bucketed.merged(), *feed.MERGED_COLUMNS) == rows_of(plain.merged(), *feed.MERGED_COLUMNS)
    assert rows_of(bucketed.quarantine(), "file_name", "line_no", "reason") == rows_of(
        plain.quarantine(), "file_name", "line_no", "reason"
    )


def test_streams_read_tables_of_several_files(spark, small_dir, scratch):
    """Tables stored as folders of part files give the batch results."""
    for name in ("readings", "station_catalog", "place_list", "reading_feed", "report_requests"):
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    data = f"{scratch}/tables"
    merged = feed_stream.run_stream_reading_feed(spark, data)
    assert rows_of(merged, *feed.MERGED_COLUMNS) == rows_of(feed.run_ingest_reading_feed(spark, small_dir), *feed.MERGED_COLUMNS)
    answers = request_stream.run_stream_report_requests(spark, data)
    cols = many_dates.REQUEST_COLUMNS
    assert rows_of(answers, *cols) == rows_of(many_dates.run_requested_reports(spark, small_dir), *cols)
    late = feed.lateness_daily(feed.classified_lines(tables.reading_feed(spark, small_dir)))
    assert rows_of(feed_stream.run_feed_lateness_daily(spark, data), *late.columns) == rows_of(late, *late.columns)


def test_a_swap_stopped_halfway_is_finished_on_restart(spark, small_dir, scratch, monkeypatch):
    """The run ends after a partition was removed and before its replacement was in place."""
    readings, delivered = tables.readings(spark, small_dir), tables.reading_feed(spark, small_dir)
    files = sorted(r["file_name"] for r in delivered.select("file_name").distinct().collect())
    feed.ingest_feed(spark, readings, delivered.where(F.col("file_name").isin(*files[: len(files) // 2])), scratch)

    def stop(df, path, *partition_by, small=False):
        if path.endswith("/merged"):
            day = df.select("rec_date").first()["rec_date"]
            shutil.rmtree(f"{scratch}/merged/rec_date={day}")
            raise InterruptedError
        return replace(df, path, *partition_by, small=small)

    replace = feed.sinks.replace_partitions
    monkeypatch.setattr(feed.sinks, "replace_partitions", stop)
    with pytest.raises(InterruptedError):
        feed.ingest_feed(spark, readings, delivered, scratch)
    monkeypatch.undo()
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    assert rows_of(store.merged(), *feed.MERGED_COLUMNS) == rows_of(feed.merged_readings(readings, delivered), *feed.MERGED_COLUMNS)


def test_an_unfinished_place_day_table_is_written_again(spark, small_dir, scratch):
    inputs = rp.load_inputs(spark, small_dir)
    whole = many_dates.place_day_values(inputs)
    whole.limit(1).write.parquet(f"{scratch}/place_days")
    values = many_dates.materialise_place_days(spark, inputs, f"{scratch}/place_days", resume=True)
    assert values.count() == whole.count()


def test_refresh_removes_rows_that_became_invalid_and_reruns_follow_the_readings(spark, scratch):
    """Made-up tables: one place at 2000 m, whose only reading is corrected to a temperature
    below absolute zero, so that its pressure is invalid."""
    station, feed_time = "XX000000001", dt.datetime(2015, 9, 21)
    folder = f"{scratch}/tables"

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    def write_reading(value):
        write("readings", [(1, station, "20150920", "TAVG", value, None, None, None, None)],
              "seq long, stn_id string, rec_date string, element string, value string, m_flag string, q_flag string, s_flag string, obs_time string")

    write_reading("12")
    write("station_catalog", [(1, f"{station}  51.0000    1.0000 2000.0    HILL")], "line_no long, line string")
    write("place_list", [(1, "name,place,longitude,latitude,elevation"), (2, "HILL,Top,51,1,2000")], "line_no long, line string")
    write("report_requests", [(1, dt.datetime(2026, 1, 1), "30200920", "Top")], "request_id long, requested_at timestamp, report_date string, place string")
    write("reading_feed", [("late.csv", 1, feed_time, f"{station},20150920,TAVG,-9999,,,,")], "file_name string, line_no long, arrived_at timestamp, line string")
    first = many_dates.run_requested_reports(spark, folder, out_dir=f"{scratch}/out").collect()
    assert [round(r["temperature"], 6) for r in first] == [14.4]
    assert refresh.run_refresh_reports_on_late_readings(spark, folder, out_dir=f"{scratch}/refreshed").count() == 0
    held = many_dates.read_answers(spark, f"{scratch}/refreshed/reports/answers", valid=False)
    assert [r["request_id"] for r in held.collect()] == [1]
    write_reading("20")
    again = many_dates.run_requested_reports(spark, folder, out_dir=f"{scratch}/out").collect()
    assert [r["temperature"] for r in again] == [24.0]
    write("reading_feed", [("late.csv", 1, feed_time, f"{station},20150921,TAVG,7,,,,")], "file_name string, line_no long, arrived_at timestamp, line string")
    for value, temperature in (("12", 14.4), ("20", 24.0)):
        write_reading(value)
        rows = refresh.run_refresh_reports_on_late_readings(spark, folder, out_dir=f"{scratch}/again").collect()
        assert [round(r["temperature"], 6) for r in rows] == [temperature]


def test_refresh_derives_only_late_place_days_and_once_for_all_requests_of_a_date(spark, scratch):
    """Made-up tables: two places, three requests for both on one date; one place is corrected."""
    late, other = "XX000000001", "XX000000002"
    asked_at, folder = dt.datetime(2026, 1, 1), f"{scratch}/tables"
    for name, rows, schema in (
        ("readings", [(i, s, "20150920", "TAVG", "10", None, None, None, None) for i, s in enumerate((late, other))],
         "seq long, stn_id string, rec_date string, element string, value string, m_flag string, q_flag string, s_flag string, obs_time string"),
        ("station_catalog", [(1, f"{late}  51.0000    1.0000  200.0    HILL"), (2, f"{other}  52.0000    1.0000  200.0    DALE")], "line_no long, line string"),
        ("place_list", [(1, "name,place,longitude,latitude,elevation"), (2, "HILL,Top,51,1,200"), (3, "DALE,Low,52,1,100")], "line_no long, line string"),
        ("report_requests", [(i, asked_at, "30200920", None) for i in (1, 2, 3)] + [(4, asked_at, "30200920", "Top"), (5, asked_at, "30200921", None)],
         "request_id long, requested_at timestamp, report_date string, place string"),
        ("reading_feed", [("late.csv", 1, dt.datetime(2015, 9, 21), f"{late},20150920,TAVG,20,,,,")], "file_name string, line_no long, arrived_at timestamp, line string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    requests, places = tables.report_requests(spark, folder), rp.load_inputs(spark, folder).places
    # Both places on the shared date and on the other one, and the named place.
    assert many_dates.shared_grid(requests, places)[0].count() == 5
    rows = refresh.run_refresh_reports_on_late_readings(spark, folder, out_dir=f"{scratch}/out").collect()
    first_day = {(r["request_id"], r["place"]): round(r["temperature"], 6) for r in rows if r["request_id"] != 5}
    assert first_day == {(i, "Top"): 24.0 for i in (1, 2, 3, 4)} | {(i, "Low"): 12.0 for i in (1, 2, 3)}
    assert sorted(r["place"] for r in rows if r["request_id"] == 5) == ["Low", "Top"] and len(rows) == 9
    recomputed = spark.read.parquet(f"{scratch}/out/place_days_refreshed").collect()
    assert [(r["place"], r["rec_date"], r["tavg"]) for r in recomputed] == [("Top", "20150920", 20.0)]


def of_january(spark, folder):
    """Readings and feed lines of one month, so that stores have few partitions."""
    readings = tables.readings(spark, folder).where("rec_date like '201501%'")
    return readings, tables.reading_feed(spark, folder).where("line like '%,201501%' or line not like '%,2015%'")


def test_a_file_that_first_came_in_part_is_completed(spark, small_dir, scratch):
    readings, delivered = of_january(spark, small_dir)
    feed.ingest_feed(spark, readings, delivered.where("line_no % 2 = 0"), scratch)
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    assert rows_of(store.merged(), *feed.MERGED_COLUMNS) == rows_of(feed.merged_readings(readings, delivered), *feed.MERGED_COLUMNS)


def test_a_store_does_not_grow_with_its_batches(spark, small_dir, scratch):
    readings, delivered = of_january(spark, small_dir)
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    few = feed.classified_lines(delivered.where("line_no <= 3"))

    def files():
        return sum(len(names) for _, _, names in os.walk(scratch))

    store.apply(few, readings)
    after_one = files()
    for _ in range(3):
        store.apply(few, readings)
    assert files() <= after_one


def test_a_withdrawn_file_leaves_no_trace_until_it_comes_again(spark, small_dir, scratch, monkeypatch):
    readings, delivered = of_january(spark, small_dir)
    whole = {r[:3]: r[3:] for r in rows_of(feed.merged_readings(readings, delivered), *feed.MERGED_COLUMNS)}
    names = [r[0] for r in delivered.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").limit(2).collect()]
    store = feed.ingest_feed(spark, readings, delivered, scratch)
    assert store.withdraw("never-delivered.csv", readings).count() == 0
    for at, name in enumerate(names):
        if at:
            # The run stops before the lines are marked; the next one goes on.
            monkeypatch.setattr(store, "record_lines", lambda lines: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store.withdraw(name, readings)
            monkeypatch.undo()
        listed = {tuple(r[:3]): tuple(r[3:]) for r in store.withdraw(name, readings).collect()}
        without = delivered.where(F.col("file_name") != name)
        left = {r[:3]: r[3:] for r in rows_of(feed.merged_readings(readings, without), *feed.MERGED_COLUMNS)}
        assert {r[:3]: r[3:] for r in rows_of(store.merged(), *feed.MERGED_COLUMNS)} == left
        assert listed == {k: (v[0], *left.get(k, (None, None, None))) for k, v in whole.items() if left.get(k) != v} and listed
        assert store.quarantine().where(F.col("file_name") == name).isEmpty()
        store = feed.ingest_feed(spark, readings, delivered, scratch)
        assert {r[:3]: r[3:] for r in rows_of(store.merged(), *feed.MERGED_COLUMNS)} == whole
