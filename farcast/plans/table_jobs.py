"""Jobs that parse, clean and check the input tables, one ``run_*`` function per job.

Each takes a Spark session and the folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import (
    baseline_day_key,
    impact_months,
    elapsed_months,
    months_to_boundary,
    warming_phase,
)
from farcast.functions.measures import (
    condition,
    first_temperature,
    flat_warming,
    rescale,
    temperature_source,
)
from farcast.operators import quality
from farcast.operators.first import first_reading, station_day_wide
from farcast.operators.grid import with_every_place
from farcast.operators.matching import place_stations, suggest_names, unmatched_places
from farcast.settings import DEFAULT_DAY_KEY, DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.sources.catalog import scan_stations
from farcast.sources.feed import scan_observations
from farcast.sources.places import drop_header_lines, report_places, scan_places
from farcast.sources.readings import (
    clean_readings,
    invalid_readings,
    observations_on_date,
    typed_readings,
    with_rejection,
)
from farcast.sources.requests import parse_report_dates, sample_report_dates
from farcast.workspace import new_run_dir


def _stations(spark, data_dir):
    return scan_stations(tables.station_catalog(spark, data_dir))


def _places(spark, data_dir):
    return scan_places(tables.place_list(spark, data_dir))


def run_scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_observations(tables.reading_feed(spark, data_dir))


def run_scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stations(spark, data_dir)


def run_scan_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _places(spark, data_dir)


def run_drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_header_lines(tables.place_list(spark, data_dir))


def run_clean_readings(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return clean_readings(tables.readings(spark, data_dir), settings)


def run_invalid_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the quarantined readings with their reason, and return them as written."""
    target = out_dir or new_run_dir(spark, "invalid-readings")
    rejected = invalid_readings(tables.readings(spark, data_dir), _stations(spark, data_dir), settings)
    sinks.replace_table(rejected, target)
    return spark.read.parquet(target)


def run_load_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Typed readings partitioned by day, with rejected rows in a quarantine table.

    The checks are per-row expressions plus a broadcast of the known station ids, so the
    quarantine and the typed table are each written straight from the source: scanning
    the readings twice costs less than writing and reading back a checked copy of the
    whole table. Both outputs are replaced on a rerun, never appended to.
    """
    target = out_dir or new_run_dir(spark, "load-readings")
    checked = with_rejection(tables.readings(spark, data_dir), _stations(spark, data_dir), settings)
    sinks.replace_table(
        checked.where(F.col("reason").isNotNull()).select("seq", "stn_id", "rec_date", "value", "reason"),
        f"{target}/quarantine",
    )
    sinks.replace_table(typed_readings(checked), f"{target}/readings", "rec_date")
    schema = (
        "seq bigint, stn_id string, element string, value double, m_flag string, q_flag string, "
        "s_flag string, obs_time string, rec_date date"
    )
    return spark.read.schema(schema).parquet(f"{target}/readings").select(
        "seq", "stn_id", "rec_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"
    )


def run_observations_on_date(spark: SparkSession, data_dir: str, day_key: str = DEFAULT_DAY_KEY) -> DataFrame:
    return observations_on_date(tables.readings(spark, data_dir), day_key)


def run_first_reading(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return first_reading(tables.readings(spark, data_dir), settings)


def run_station_day_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The station-day table, written partitioned by day and returned as read back."""
    target = out_dir or new_run_dir(spark, "station-day-wide")
    sinks.replace_table(station_day_wide(tables.readings(spark, data_dir), settings), target, "rec_date", small=True)
    schema = "stn_id string, tavg double, tmax double, tmin double, prcp double, snow double, snwd double, rec_date string"
    return spark.read.schema(schema).parquet(target).select(
        "stn_id", "rec_date", "tavg", "tmax", "tmin", "prcp", "snow", "snwd"
    )


def temperature_fallback(wide: DataFrame) -> DataFrame:
    tavg, tmax, tmin = F.col("tavg"), F.col("tmax"), F.col("tmin")
    return wide.select(
        "stn_id",
        "rec_date",
        first_temperature(tavg, tmax, tmin).alias("temperature_raw"),
        temperature_source(tavg, tmax, tmin).alias("temp_source"),
    )


def _wide(spark, data_dir, settings):
    return station_day_wide(tables.readings(spark, data_dir), settings)


def run_temperature_fallback(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return temperature_fallback(_wide(spark, data_dir, settings))


def run_apply_warming(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    fallback = temperature_fallback(_wide(spark, data_dir, settings))
    return fallback.where(F.col("temperature_raw").isNotNull()).select(
        "stn_id", "rec_date", flat_warming(F.col("temperature_raw"), settings).alias("warmed")
    )


def run_rescale_extremes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    warmed = run_apply_warming(spark, data_dir, settings)
    return warmed.select("stn_id", "rec_date", rescale(F.col("warmed"), settings).alias("temperature"))


def run_classify_condition(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    wide = _wide(spark, data_dir, settings)
    return wide.select(
        "stn_id", "rec_date", condition(F.col("prcp"), F.col("snow"), F.col("snwd"), settings).alias("condition")
    )


def run_place_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_stations(report_places(_places(spark, data_dir)), _stations(spark, data_dir))


def run_unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _stations(spark, data_dir)
    places = report_places(_places(spark, data_dir))
    return unmatched_places(places, stations, place_stations(places, stations))


def run_suggest_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest catalogue name for every place whose station name matches none."""
    return suggest_names(run_unmatched_places(spark, data_dir), _stations(spark, data_dir))


def run_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_conflicts(_stations(spark, data_dir))


def run_place_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.place_duplicates(_places(spark, data_dir))


def run_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_conflicts(tables.readings(spark, data_dir))


def run_attach_location(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Coordinates of each request's place, from the place's first line; found flags a match."""
    requests = tables.report_requests(spark, data_dir).where(F.col("place").isNotNull())
    places = report_places(_places(spark, data_dir)).select(
        "place", "latitude", "longitude", "elevation", F.lit(True).alias("found")
    )
    joined = requests.join(places, "place", "left")
    return joined.select(
        "request_id",
        "place",
        F.coalesce("found", F.lit(False)).alias("found"),
        "latitude",
        "longitude",
        "elevation",
    )


def run_parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_dates(tables.report_requests(spark, data_dir))


def _ok_dates(spark, data_dir):
    return parse_report_dates(tables.report_requests(spark, data_dir)).where(F.col("status") == "ok")


def run_baseline_date(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return _ok_dates(spark, data_dir).select(
        "request_id", baseline_day_key(F.col("parsed_date"), settings).alias("day_key")
    )


def run_warming_phase(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    d = F.col("parsed_date")
    return _ok_dates(spark, data_dir).select(
        "request_id",
        warming_phase(d, settings).alias("phase"),
        months_to_boundary(d, settings).alias("months_to_boundary"),
    )


def run_impact_months(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    d = F.col("parsed_date")
    return _ok_dates(spark, data_dir).select(
        "request_id",
        impact_months(d, settings).alias("impact_months"),
        elapsed_months(d, settings).alias("elapsed_months"),
    )


def run_sample_report_dates(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return sample_report_dates(tables.report_requests(spark, data_dir), settings)


def run_report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place paired with every distinct valid requested date."""
    places = report_places(_places(spark, data_dir)).select("place")
    dates = (
        parse_report_dates(tables.report_requests(spark, data_dir))
        .where(F.col("parsed_date").isNotNull())
        .select(F.col("parsed_date").alias("report_date"))
        .distinct()
    )
    return with_every_place(dates, places).select("place", "report_date")
