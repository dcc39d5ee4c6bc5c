"""Report jobs over a folder of input tables.

Each ``run_*`` function takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that write output take an ``out_dir``; without one they write to
a new folder below the session's shared folder (see ``farcast.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import elapsed_months
from farcast.functions.draws import run_date
from farcast.functions.formatting import era_time
from farcast.functions.measures import progressive_temperature
from farcast.operators.pivot import keep_unobserved_places, pivot_elements
from farcast.plans import report as rp
from farcast.settings import DEFAULT_DAY_KEY, DEFAULT_REPORT_DATE, DEFAULT_SETTINGS, ReportSettings
from farcast.sources import files, sinks
from farcast.sources.places import report_places, scan_places
from farcast.workspace import new_run_dir


def _day_key(report_date, settings: ReportSettings) -> str:
    d = rp.as_date(report_date)
    return f"{settings.baseline_year:04d}{d.month:02d}{d.day:02d}"


def write_daily_report(
    spark: SparkSession, frame: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialise a report frame and its outputs below out_dir; return the typed report.

    The full frame is written once (rows/), then read back to split it into the report,
    the pressure quarantine (pressure_quarantine/) and the text lines (lines/). The lines
    folder must not exist yet; the job fails rather than overwrite it.
    """
    lines_dir = f"{out_dir}/lines"
    if sinks.read_parquet_if_exists(spark, f"{out_dir}/rows") is not None:
        raise FileExistsError(f"{out_dir} already holds a report")
    if settings.on_invalid_pressure == "fail":
        frame = frame.checkpoint()
        if bad := rp.pressure_quarantine(frame).limit(10).collect():
            raise ValueError(f"invalid pressure at {', '.join(r['place'] for r in bad)}")
    sinks.replace_table(frame, f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    sinks.replace_table(rp.pressure_quarantine(written), f"{out_dir}/pressure_quarantine")
    report = rp.report_rows(written)
    sinks.write_lines(rp.report_lines(report, settings), lines_dir)
    return report


def run_daily_report(
    spark: SparkSession,
    data_dir: str,
    report_date=DEFAULT_REPORT_DATE,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
    places: list[str] | None = None,
) -> DataFrame:
    """Report on every or the given places for one date, with lines and quarantine in out_dir."""
    inputs = rp.for_places(rp.load_inputs(spark, data_dir), places)
    frame = rp.report_for_date(inputs, report_date, settings)
    return write_daily_report(spark, frame, out_dir or new_run_dir(spark, "daily-report"), settings)


def report_from_files(
    spark: SparkSession,
    readings_path: str,
    stations_path: str,
    places_path: str,
    report_date=DEFAULT_REPORT_DATE,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
    places: list[str] | None = None,
) -> DataFrame:
    """The daily report from the three source text files, each one file or a folder of parts."""
    inputs = rp.parsed_inputs(
        files.read_observations(spark, readings_path), files.read_lines(spark, stations_path), files.read_lines(spark, places_path)
    )
    frame = rp.report_for_date(rp.for_places(inputs, places), report_date, settings)
    return write_daily_report(spark, frame, out_dir or new_run_dir(spark, "file-report"), settings)


def run_sampled_date_report(
    spark: SparkSession,
    data_dir: str,
    run: int = 0,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The daily report for the reproducibly sampled date of a numbered run."""
    return run_daily_report(
        spark, data_dir, run_date(run, settings), out_dir or new_run_dir(spark, f"sampled-report-{run}"), settings
    )


def run_progressive_daily_report(
    spark: SparkSession,
    data_dir: str,
    report_date=DEFAULT_REPORT_DATE,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The daily report under the progressive warming scenario."""
    from dataclasses import replace

    progressive = replace(settings, warming="progressive")
    frame = rp.report_for_date(rp.load_inputs(spark, data_dir), report_date, progressive)
    return rp.report_rows(frame)


def run_report_frame(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return rp.report_for_date(rp.load_inputs(spark, data_dir), report_date, settings)


def run_place_observations(
    spark: SparkSession, data_dir: str, day_key: str = DEFAULT_DAY_KEY, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    from farcast.operators.matching import place_observations

    inputs = rp.load_inputs(spark, data_dir)
    day = inputs.readings.where(F.col("rec_date") == F.lit(day_key))
    return place_observations(day, inputs.matches)


def first_place_name(spark: SparkSession, data_dir: str) -> str | None:
    """The place on the first data line of the place list (one row fetched)."""
    from farcast.sources.places import scan_places

    row = scan_places(tables.place_list(spark, data_dir)).orderBy("line_no").select("place").first()
    return row["place"] if row else None


def run_select_readings(
    spark: SparkSession,
    data_dir: str,
    place: str | None = None,
    day_key: str = DEFAULT_DAY_KEY,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    from farcast.operators.matching import select_readings

    chosen = place if place is not None else first_place_name(spark, data_dir)
    return select_readings(run_place_observations(spark, data_dir, day_key, settings), chosen, settings)


def run_pivot_elements(
    spark: SparkSession, data_dir: str, day_key: str = DEFAULT_DAY_KEY, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    inputs = rp.load_inputs(spark, data_dir)
    return pivot_elements(inputs.readings, inputs.matches, day_key, settings)


def run_keep_unobserved_places(
    spark: SparkSession, data_dir: str, day_key: str = DEFAULT_DAY_KEY, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    inputs = rp.load_inputs(spark, data_dir)
    pivoted = pivot_elements(inputs.readings, inputs.matches, day_key, settings)
    return keep_unobserved_places(inputs.places, pivoted, settings)


def run_impute_temperature(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    frame = run_report_frame(spark, data_dir, report_date, settings)
    return frame.select("place", "temperature_raw", "temp_source")


def run_barometric_pressure(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    frame = run_report_frame(spark, data_dir, report_date, settings)
    return frame.select("place", "elevation", "temperature", "pressure_pa")


def run_validate_pressure(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    frame = run_report_frame(spark, data_dir, report_date, settings)
    return frame.select("place", "pressure_pa", F.col("pressure_ok").alias("ok"))


def run_progressive_warming(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    frame = run_report_frame(spark, data_dir, report_date, settings)
    date = F.col("report_date")
    return frame.select(
        "place",
        elapsed_months(date, settings).alias("elapsed_months"),
        progressive_temperature(F.col("temperature_raw"), date, settings).alias("temperature"),
    )


def drawn_for_places(spark: SparkSession, data_dir: str, report_date, settings: ReportSettings) -> DataFrame:
    """Humidity and time of day of every place, from the place list alone."""
    places = report_places(scan_places(tables.place_list(spark, data_dir)))
    return rp.with_draws(places.select("place", F.lit(rp.as_date(report_date)).alias("report_date")), settings)


def run_fill_humidity(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return drawn_for_places(spark, data_dir, report_date, settings).select("place", "humidity")


def run_assign_time_of_day(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return drawn_for_places(spark, data_dir, report_date, settings).select("place", "report_time")


def run_era_timestamp(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    frame = drawn_for_places(spark, data_dir, report_date, settings)
    return frame.select("place", era_time(F.col("report_time"), settings.era_prefix).alias("era_time"))


def _report(spark, data_dir, report_date, settings) -> DataFrame:
    return rp.daily_report(rp.load_inputs(spark, data_dir), report_date, settings)


def run_format_measures(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return rp.format_measures(_report(spark, data_dir, report_date, settings), settings)


def run_report_records(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return rp.report_records(_report(spark, data_dir, report_date, settings), settings)


def run_report_lines(
    spark: SparkSession, data_dir: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return rp.report_lines(_report(spark, data_dir, report_date, settings), settings)


def run_write_report(
    spark: SparkSession,
    data_dir: str,
    report_date=DEFAULT_REPORT_DATE,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report lines for a date to a new folder and return them as read back."""
    target = out_dir or new_run_dir(spark, "report-lines")
    sinks.write_lines(run_report_lines(spark, data_dir, report_date, settings), target)
    return sinks.read_lines(spark, target)


def run_hottest_places(
    spark: SparkSession,
    data_dir: str,
    report_date=DEFAULT_REPORT_DATE,
    k: int = 10,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The k hottest places of the report; a top-k keeps only k rows per task before merging."""
    report = _report(spark, data_dir, report_date, settings)
    top = report.orderBy(F.col("temperature").desc(), F.col("place").asc()).limit(k)
    from pyspark.sql import Window

    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("temperature").desc(), F.col("place").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "place", "temperature", "temp_source", "condition")
