"""The weather report: one row per place and report date, borrowed from the baseline year.

For a far-future date the report reads the baseline-year readings of the same month and
day, takes for each place the first usable reading of each element across the stations
its name matches, fills what is missing with reproducible draws, applies the warming
scenario, and derives condition and barometric pressure.

The whole report is one lazy plan over the fact table, whatever the number of places or
dates: readings are reduced to station-days (partial aggregation before the shuffle),
joined to the small place-station table, folded per place, then joined to the grid of
places and dates that the report must produce.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import baseline_day_key
from farcast.functions.draws import place_draw
from farcast.functions.formatting import era_time, time_of_day, two_decimals
from farcast.functions.measures import (
    condition,
    final_temperature,
    first_temperature,
    pressure_ok,
    pressure_pa,
    temperature_source,
)
from farcast.operators.matching import place_stations
from farcast.operators.pivot import place_elements
from farcast.settings import DEFAULT_REPORT_DATE, DEFAULT_SETTINGS, ReportSettings
from farcast.sources.catalog import scan_stations
from farcast.sources.places import report_places, scan_places

REPORT_COLUMNS = (
    "place", "report_date", "report_time", "latitude", "longitude", "elevation",
    "condition", "temperature", "temp_source", "pressure_pa", "humidity",
)


@dataclass(frozen=True)
class ReportInputs:
    """The parsed inputs of a report: readings, catalogue stations, places and matches."""

    readings: DataFrame
    stations: DataFrame
    places: DataFrame
    matches: DataFrame


def parsed_inputs(readings: DataFrame, station_lines: DataFrame, place_lines: DataFrame) -> ReportInputs:
    stations = scan_stations(station_lines)
    places = report_places(scan_places(place_lines))
    return ReportInputs(readings=readings, stations=stations, places=places, matches=place_stations(places, stations))


def load_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return parsed_inputs(
        tables.readings(spark, data_dir), tables.station_catalog(spark, data_dir), tables.place_list(spark, data_dir)
    )


def for_places(inputs: ReportInputs, chosen: list[str] | None) -> ReportInputs:
    """The inputs limited to the chosen places, compared exactly; None means all.

    Fails when a chosen place is not in the place list.
    """
    if chosen is None:
        return inputs
    places = inputs.places.where(F.col("place").isin(chosen))
    missing = set(chosen) - {r["place"] for r in places.select("place").collect()}
    if missing:
        raise ValueError(f"not in the place list: {', '.join(sorted(missing))}")
    return replace(inputs, places=places, matches=inputs.matches.where(F.col("place").isin(chosen)))


def as_date(value) -> dt.date:
    """Accept a date or yyyyMMdd / yyyy-MM-dd text."""
    if isinstance(value, dt.date):
        return value
    text = str(value).replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def imputed_temperature(values: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add temperature_raw and temp_source, drawing 15..34 when no temperature exists.

    Drawn degrees are written in the unit of the readings, like observed ones.
    """
    tavg, tmax, tmin = F.col("tavg"), F.col("tmax"), F.col("tmin")
    draw = F.lit(settings.impute_low) + place_draw(
        "temp", settings.impute_span, F.col("place"), F.col("report_date"), settings
    )
    if settings.temperature_unit == "tenths":
        draw = draw * F.lit(10)
    return values.withColumn(
        "temperature_raw", F.coalesce(first_temperature(tavg, tmax, tmin), draw.cast("double"))
    ).withColumn(
        "temp_source", F.coalesce(temperature_source(tavg, tmax, tmin), F.lit("imputed"))
    )


def with_draws(rows: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add humidity and report_time, which depend on place and report_date alone."""
    place, date = F.col("place"), F.col("report_date")
    humidity = F.lit(settings.humidity_low) + place_draw("humidity", settings.humidity_span, place, date, settings)
    minute = place_draw("minute", settings.minutes_span, place, date, settings)
    return rows.withColumn("humidity", humidity.cast("double")).withColumn("report_time", time_of_day(date, minute))


def derive_report(values: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """From grid rows with element values to every report measure.

    values has place, report_date, the place's coordinates and the six element values.
    Adds temperature_raw, temp_source, temperature, condition, pressure_pa, pressure_ok,
    humidity and report_time.
    """
    date = F.col("report_date")
    return with_draws(
        imputed_temperature(values, settings).withColumn("temperature", final_temperature(F.col("temperature_raw"), date, settings))
        .withColumn("condition", condition(F.col("prcp"), F.col("snow"), F.col("snwd"), settings))
        .withColumn("pressure_pa", pressure_pa(F.col("elevation"), F.col("temperature")))
        .withColumn("pressure_ok", pressure_ok(F.col("pressure_pa"))),
        settings,
    )


def grid_values(grid: DataFrame, place_values: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Attach to each (place, report_date) row the place's element values for its baseline day."""
    keyed = grid.withColumn("rec_date", baseline_day_key(F.col("report_date"), settings))
    return keyed.join(place_values, ["place", "rec_date"], "left")


def report_for_date(
    inputs: ReportInputs, report_date, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every place's report measures for one date, valid pressure or not.

    The readings are filtered to the baseline day before anything else, and the filter
    reaches the Parquet scan.
    """
    date = as_date(report_date)
    day_key = f"{settings.baseline_year:04d}{date.month:02d}{date.day:02d}"
    day = inputs.readings.where(F.col("rec_date") == F.lit(day_key))
    values = place_elements(day, inputs.matches, settings)
    grid = inputs.places.select(
        "place", F.lit(date).alias("report_date"), "latitude", "longitude", "elevation"
    )
    return derive_report(grid_values(grid, values, settings), settings)


def report_rows(frame: DataFrame) -> DataFrame:
    """The typed report: rows with a valid pressure, in report column order."""
    return frame.where(F.col("pressure_ok")).select(*REPORT_COLUMNS)


def pressure_quarantine(frame: DataFrame) -> DataFrame:
    """Rows left out of the report because their pressure is not a positive number."""
    return frame.where(~F.col("pressure_ok")).select(
        "place", "report_date", "elevation", "temperature", "pressure_pa"
    )


def format_measures(report: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The six numbers of each report row as text with two decimals and unit labels."""
    return report.select(
        "place",
        two_decimals(F.col("latitude")).alias("latitude_text"),
        two_decimals(F.col("longitude")).alias("longitude_text"),
        two_decimals(F.col("elevation"), settings.elevation_label).alias("elevation_text"),
        two_decimals(F.col("temperature"), settings.temperature_label).alias("temperature_text"),
        two_decimals(F.col("pressure_pa"), settings.pressure_label).alias("pressure_text"),
        two_decimals(F.col("humidity"), settings.humidity_label).alias("humidity_text"),
    )


def report_records(report: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The seven text fields of the published record, with the location nested."""
    return record_columns(report, settings).select(
        "place",
        "location",
        "date",
        "condition",
        F.col("temperature_text").alias("temperature"),
        F.col("pressure_text").alias("pressure"),
        F.col("humidity_text").alias("humidity"),
    )


def record_columns(report: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """report_records computed row by row, without a join, for any report frame."""
    return report.select(
        *[c for c in report.columns if c not in ("location", "date")],
        F.struct(
            two_decimals(F.col("latitude")).alias("latitude"),
            two_decimals(F.col("longitude")).alias("longitude"),
            two_decimals(F.col("elevation"), settings.elevation_label).alias("elevation"),
        ).alias("location"),
        era_time(F.col("report_time"), settings.era_prefix).alias("date"),
        two_decimals(F.col("temperature"), settings.temperature_label).alias("temperature_text"),
        two_decimals(F.col("pressure_pa"), settings.pressure_label).alias("pressure_text"),
        two_decimals(F.col("humidity"), settings.humidity_label).alias("humidity_text"),
    )


def line_text(records: DataFrame) -> DataFrame:
    """Add the published pipe-delimited line to record columns.

    Null parts become empty strings so that fields never shift; square brackets are then
    removed from the whole line. Delimiters inside names are not escaped.
    """
    def part(c):
        return F.coalesce(c, F.lit(""))

    loc = F.concat_ws(
        ",",
        part(F.col("location.latitude")),
        part(F.col("location.longitude")),
        part(F.col("location.elevation")),
    )
    line = F.concat_ws(
        "|",
        part(F.col("place")),
        loc,
        part(F.col("date")),
        part(F.col("condition")),
        part(F.col("temperature_text")),
        part(F.col("pressure_text")),
        part(F.col("humidity_text")),
    )
    return records.withColumn("line", F.translate(line, "[]", ""))


def report_lines(report: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """place and its published report line, one per report row."""
    return line_text(record_columns(report, settings)).select("place", "line")


def daily_report(
    inputs: ReportInputs, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The typed report for every place on one date; invalid pressures left out."""
    return report_rows(report_for_date(inputs, report_date, settings))
