"""Reports for many dates at once: every place by day, requests, and the warming window.

All of these start from one table of place-day element values, computed in one pass over
the readings (station-days first, then folded per place). A report row for any place and
date is that place's values for the baseline day of the date, plus per-row arithmetic.
Jobs that write materialise the place-day table first: later joins then read a written
table whose size can be checked cheaply before choosing a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast.functions.dates import baseline_day_key, elapsed_months, impact_months
from farcast.functions.measures import (
    condition,
    first_temperature,
    flat_warming,
    rescale,
    temperature_source,
)
from farcast.operators.grid import spread_rows, with_every_place
from farcast.operators.joins import join_dimension
from farcast.operators.pivot import place_elements
from farcast.plans import report as rp
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.sources.requests import resolved_requests
from farcast import tables
from farcast.workspace import new_run_dir

VALUE_COLUMNS = ("tavg", "tmax", "tmin", "prcp", "snow", "snwd")
PLACE_DAY_SCHEMA = (
    "place string, rec_date string, tavg double, tmax double, tmin double, "
    "prcp double, snow double, snwd double"
)


def place_day_values(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(place, rec_date) with the six element values, for every day a place has readings."""
    return place_elements(inputs.readings, inputs.matches, settings)


def attach_values(
    grid: DataFrame, values: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left-join each grid row to its place's values for the baseline day of its date."""
    keyed = grid.withColumn("rec_date", baseline_day_key(F.col("report_date"), settings))
    return keyed.join(values, ["place", "rec_date"], "left")


def report_from_grid(
    grid: DataFrame, values: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Full report measures for every (place, report_date) grid row, valid or not."""
    return rp.derive_report(attach_values(grid, values, settings), settings)


def materialise_place_days(
    spark: SparkSession, inputs: rp.ReportInputs, path: str, settings: ReportSettings = DEFAULT_SETTINGS, resume: bool = False
) -> DataFrame:
    """Write the place-day values and return the written table.

    resume keeps the table of an earlier run over the same inputs, if that run finished it.
    """
    written = sinks.read_whole_table(spark, path, PLACE_DAY_SCHEMA) if resume else None
    if written is None:
        sinks.replace_whole_table(place_day_values(inputs, settings), path)
        written = spark.read.schema(PLACE_DAY_SCHEMA).parquet(path)
    return written


# ---------------------------------------------------------------- place by baseline day


def baseline_day_keys(settings: ReportSettings = DEFAULT_SETTINGS) -> list[str]:
    start = dt.date(settings.baseline_year, 1, 1)
    days = (dt.date(settings.baseline_year + 1, 1, 1) - start).days
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(days)]


def day_weather(prefix: str = "", settings: ReportSettings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Temperature, its source and the condition from the element columns with a prefix."""
    tavg, tmax, tmin, prcp, snow, snwd = (F.col(prefix + c) for c in VALUE_COLUMNS)
    raw = first_temperature(tavg, tmax, tmin)
    return {
        "temperature_raw": raw,
        "temp_source": temperature_source(tavg, tmax, tmin),
        "temperature": rescale(flat_warming(raw, settings), settings),
        "condition": condition(prcp, snow, snwd, settings),
    }


def place_day_weather(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every place on every baseline day: observed temperature, its source and condition.

    No imputation: temperature_raw and temp_source are null when no temperature exists.
    """
    keys = F.array(*[F.lit(k) for k in baseline_day_keys(settings)])
    grid = spread_rows(inputs.places.select("place"), "place").select("place", F.explode(keys).alias("day_key"))
    values = place_day_values(inputs, settings).withColumnRenamed("rec_date", "day_key")
    joined = grid.join(values, ["place", "day_key"], "left")
    weather = day_weather(settings=settings)
    return joined.select("place", "day_key", *(weather[c].alias(c) for c in weather))


def run_place_day_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the place-day weather table partitioned by day_key; return it as read back."""
    target = out_dir or new_run_dir(spark, "place-day-weather")
    sinks.replace_table(place_day_weather(rp.load_inputs(spark, data_dir), settings), target, "day_key", small=True)
    schema = "place string, temperature_raw double, temp_source string, temperature double, condition string, day_key string"
    return spark.read.schema(schema).parquet(target).select(
        "place", "day_key", "temperature_raw", "temp_source", "temperature", "condition"
    )


# ---------------------------------------------------------------- requests

REQUEST_COLUMNS = ("request_id",) + rp.REPORT_COLUMNS
PLACE_COLUMNS = ("place", "latitude", "longitude", "elevation")


def checked_requests(
    requests: DataFrame, places: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, keep: tuple[str, ...] = (),
    place_columns: tuple[str, ...] = PLACE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid ones, with the coordinates of a named place, and quarantined ones.

    A request with a place must name a listed place exactly; one without a place covers
    every place. The valid requests keep the columns in keep.
    """
    resolved = resolved_requests(requests, settings, keep)
    # One left join both flags unknown places and brings the coordinates of known ones.
    known = places.select(*place_columns).withColumn("known", F.lit(True))
    flagged = resolved.join(known, "place", "left")
    reason = F.when(F.col("status") == "invalid", F.lit("invalid_date")).when(
        F.col("place").isNotNull() & F.col("known").isNull(), F.lit("unknown_place")
    )
    flagged = flagged.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(
        "request_id", "requested_at", "place", "status", "reason"
    )
    return flagged.where(F.col("reason").isNull()), quarantine


def request_grid(
    requests: DataFrame, places: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, keep: tuple[str, ...] = (),
    place_columns: tuple[str, ...] = PLACE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Split requests into report grid rows, one per request and place, and quarantined requests.

    The grid keeps the request columns in keep and the columns of the places in place_columns.
    """
    valid, quarantine = checked_requests(requests, places, settings, keep, place_columns)
    named = valid.where(F.col("place").isNotNull())
    every = valid.where(F.col("place").isNull()).select("request_id", "report_date", *keep)
    cols = ["request_id", "report_date", *place_columns, *keep]
    expanded = with_every_place(every, places.select(*place_columns))
    return named.select(*cols).unionByName(expanded.select(*cols)), quarantine


def shared_grid(
    requests: DataFrame, places: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """request_grid with one row per place for all requests of a date that cover every place.

    A report depends on its place and date alone, so it is derived once for these requests.
    They are listed in the column asked, which for_each_request turns into rows again.
    """
    valid, quarantine = checked_requests(requests, places, settings)
    request = F.struct("request_id")
    named = valid.where(F.col("place").isNotNull()).select("report_date", *PLACE_COLUMNS, F.array(request).alias("asked"))
    dates = valid.where(F.col("place").isNull()).groupBy("report_date").agg(F.collect_list(request).alias("asked"))
    return named.unionByName(with_every_place(dates, places.select(*PLACE_COLUMNS))), quarantine


def for_each_request(reports: DataFrame) -> DataFrame:
    """The answers: each report of a shared grid once for every request that asked for it."""
    columns = [c for c in REQUEST_COLUMNS if c != "request_id"]
    return reports.select(F.inline("asked"), *columns, "pressure_ok")


def requested_report_frame(
    inputs: rp.ReportInputs,
    requests: DataFrame,
    values: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """The answers to all valid requests, whatever their pressure, and the quarantined requests."""
    grid, quarantine = shared_grid(requests, inputs.places, settings)
    return for_each_request(report_from_grid(grid, values, settings)), quarantine


def run_requested_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Answer every report request in one job.

    Writes: place_days/ (the values table), answers/ (all rows, partitioned by report_date,
    with pressure_ok) and request_quarantine/. Returns the answers with a valid pressure.
    """
    target = out_dir or new_run_dir(spark, "requested-reports")
    inputs = rp.load_inputs(spark, data_dir)
    values = materialise_place_days(spark, inputs, f"{target}/place_days", settings)
    frame, quarantine = requested_report_frame(inputs, tables.report_requests(spark, data_dir), values, settings)
    write_request_outputs(frame, quarantine, target)
    return read_answers(spark, f"{target}/answers")


def write_request_outputs(frame: DataFrame, quarantine: DataFrame, target: str) -> None:
    sinks.replace_table(quarantine, f"{target}/request_quarantine")
    sinks.replace_table(frame.select(*REQUEST_COLUMNS, "pressure_ok"), f"{target}/answers", "report_date")


ANSWER_SCHEMA = (
    "request_id bigint, place string, report_time string, latitude double, longitude double, "
    "elevation double, condition string, temperature double, temp_source string, "
    "pressure_pa double, humidity double, pressure_ok boolean, report_date date"
)


def read_answers(spark: SparkSession, path: str, valid: bool = True) -> DataFrame:
    """The answers with a valid pressure, or those held back for an invalid one."""
    rows = spark.read.schema(ANSWER_SCHEMA).parquet(path)
    return rows.where(F.col("pressure_ok") == F.lit(valid)).select(*REQUEST_COLUMNS)


# ---------------------------------------------------------------- warming window


def window_dates(settings: ReportSettings = DEFAULT_SETTINGS) -> list[dt.date]:
    """Every day from the window start to its end, both included."""
    days = (settings.window_end - settings.window_start).days + 1
    return [settings.window_start + dt.timedelta(days=i) for i in range(days)]


def day_key_text(date: dt.date, settings: ReportSettings = DEFAULT_SETTINGS) -> str:
    return f"{settings.baseline_year:04d}{date.month:02d}{date.day:02d}"


def window_calendar(spark: SparkSession, dates: list[dt.date], settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """report_date and its baseline day key (rec_date) for each given date.

    Its size is set by the dates asked for (at most the days of the warming window), never
    by the data, so it is always safe to broadcast.
    """
    return spark.createDataFrame([(d, day_key_text(d, settings)) for d in dates], "report_date date, rec_date string")


def window_report_frame(
    inputs: rp.ReportInputs,
    values: DataFrame,
    dates: list[dt.date],
    settings: ReportSettings = DEFAULT_SETTINGS,
    places: DataFrame | None = None,
) -> DataFrame:
    """Report measures for each place on each of the given dates.

    The grid is first built per place and baseline day key (at most 366 keys, whatever
    the number of dates), joined to the place-day values there, and only then expanded
    to report dates through a broadcast calendar. Several report dates share one day key,
    so the rows that a shuffle join moves are about a third of the final rows, and the
    expansion itself happens inside the tasks that hold the joined rows.
    """
    spark = values.sparkSession
    coords = (places if places is not None else inputs.places).select(
        "place", "latitude", "longitude", "elevation"
    )
    keys = sorted({day_key_text(d, settings) for d in dates})
    key_grid = spread_rows(coords, "place").select("*", F.explode(F.array(*[F.lit(k) for k in keys])).alias("rec_date"))
    valued = key_grid.join(values, ["place", "rec_date"], "left")
    framed = valued.join(F.broadcast(window_calendar(spark, dates, settings)), "rec_date")
    return rp.derive_report(framed, settings)


BACKFILL_SCHEMA = (
    "place string, report_time string, latitude double, longitude double, elevation double, "
    "condition string, temperature double, temp_source string, pressure_pa double, "
    "humidity double, pressure_ok boolean, report_date date"
)


def run_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_days: int = 370,
    stop_after_chunks: int | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Materialise the report for every place on every day of the warming window.

    The window is written in chunks of days. Each chunk replaces exactly its own
    report_date partitions (dynamic partition overwrite) and is then recorded in a
    manifest table; a restart with the same out_dir skips recorded days, and a chunk that
    was interrupted before its record is simply written again, never duplicated.
    stop_after_chunks ends the run early, as an interruption would.
    """
    target = out_dir or new_run_dir(spark, "report-backfill")
    inputs = rp.load_inputs(spark, data_dir)
    values = materialise_place_days(spark, inputs, f"{target}/place_days", settings, resume=True)
    manifest = sinks.read_parquet_if_exists(spark, f"{target}/manifest")
    done = set()
    if manifest is not None:
        done = {r["report_date"] for r in manifest.select("report_date").distinct().toLocalIterator()}
    todo = [d for d in window_dates(settings) if d not in done]
    chunks = [todo[i : i + chunk_days] for i in range(0, len(todo), chunk_days)]
    for n, chunk in enumerate(chunks):
        if stop_after_chunks is not None and n >= stop_after_chunks:
            break
        write_backfill_chunk(spark, inputs, values, chunk, target, settings)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(f"{target}/report").where("pressure_ok").select(*rp.REPORT_COLUMNS)


def write_backfill_chunk(spark, inputs, values, chunk, target, settings) -> None:
    """Write one chunk of consecutive days, invalid pressures flagged, then record the days."""
    frame = window_report_frame(inputs, values, chunk, settings)
    sinks.replace_partitions(frame.select(*rp.REPORT_COLUMNS, "pressure_ok"), f"{target}/report", "report_date", small=True)
    days = spark.createDataFrame([(d,) for d in chunk], "report_date date")
    sinks.append_table(days, f"{target}/manifest")


def backfill_frame(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The backfill rows as one lazy plan, without writing."""
    inputs = rp.load_inputs(spark, data_dir)
    values = place_day_values(inputs, settings)
    return window_report_frame(inputs, values, window_dates(settings), settings)


def run_condition_calendar(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Places per (day, condition, temperature source) over the window, with temperature stats.

    Rows with an invalid pressure are left out inside the aggregates rather than by a
    filter before them: a filter would be pushed below the projection that derives the
    temperature and evaluate the reproducible draws once more for the test.
    """
    rows = backfill_frame(spark, data_dir, settings)
    ok = F.col("pressure_ok")
    valid_temperature = F.when(ok, F.col("temperature"))
    counts = rows.groupBy("report_date", "condition", "temp_source").agg(
        F.count(F.when(ok, 1)).alias("places"),
        F.avg(valid_temperature).alias("mean_temperature"),
        F.min(valid_temperature).alias("min_temperature"),
        F.max(valid_temperature).alias("max_temperature"),
    )
    return counts.where(F.col("places") > 0)


def run_place_history_report(
    spark: SparkSession, data_dir: str, place: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One place's report on every day of the window, with the warming months of each date.

    Only the chosen place is expanded over the window, and its readings are the only ones
    folded; every row equals the backfill row of that place and date.
    """
    from farcast.plans.report_jobs import first_place_name

    chosen = place if place is not None else first_place_name(spark, data_dir)
    inputs = rp.load_inputs(spark, data_dir)
    one = inputs.places.where(F.col("place") == F.lit(chosen))
    matches = inputs.matches.where(F.col("place") == F.lit(chosen))
    readings = join_dimension(inputs.readings, matches.select("stn_id").distinct(), "stn_id", "left_semi")
    frame = window_report_frame(inputs, place_elements(readings, matches, settings), window_dates(settings), settings, places=one).where(F.col("pressure_ok"))
    d = F.col("report_date")
    return frame.select(
        "place",
        "report_date",
        "condition",
        "temperature",
        "temp_source",
        "pressure_pa",
        "humidity",
        impact_months(d, settings).alias("impact_months"),
        elapsed_months(d, settings).alias("elapsed_months"),
    )


def run_report_drift_by_month(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean report temperature per place and calendar month of the warming window, under the
    flat factor and under the progressive scenario, side by side.

    Both temperatures come from the same place-day rows of the window in one pass: the
    flat one is the report's temperature, the progressive one is derived from the same
    raw temperature and the date's elapsed months. Every place-day of the window counts,
    whatever its pressure, since the temperature is defined for all of them.
    """
    from farcast.functions.measures import progressive_temperature

    rows = backfill_frame(spark, data_dir, settings)
    d = F.col("report_date")
    month = F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))
    progressive = progressive_temperature(F.col("temperature_raw"), d, settings)
    return (
        rows.select("place", month.alias("month"), "temperature", progressive.alias("progressive"))
        .groupBy("place", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("temperature").alias("mean_flat"),
            F.avg("progressive").alias("mean_progressive"),
        )
        .withColumn("difference", F.col("mean_progressive") - F.col("mean_flat"))
    )
