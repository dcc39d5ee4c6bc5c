"""Climate and coverage analytics over the baseline year, and request statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day, warming_phase
from farcast.functions.measures import condition, first_temperature, temperature_source
from farcast.functions.values import is_missing_value, value_num
from farcast.operators.first import first_reading, station_day_wide
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources.catalog import scan_stations
from farcast.sources.requests import parse_report_dates


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def year_month(date: Column) -> Column:
    return F.concat(
        F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(date).cast("string"), 2, "0")
    )


def station_coverage(readings: DataFrame, stations: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How completely each catalogued station reports each report element over the year.

    One pass reduces readings to station-day-element keys (row count and first usable
    value), a second folds keys to station-element; the catalogue is then expanded over the
    six elements so that stations without readings show zero coverage.
    """
    key = ["stn_id", "rec_date", "element"]
    num = value_num(F.col("value"))
    usable_seq = F.when(num.isNotNull(), F.col("seq"))
    per_key = (
        readings.where(F.col("element").isin(*settings.elements))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(usable_seq).alias("first_seq"),
            F.min_by(num, usable_seq).alias("first_value"),
        )
    )
    covered = (
        F.col("first_seq").isNotNull()
        & ~F.coalesce(is_missing_value(F.col("first_value"), settings), F.lit(False))
        & is_baseline_day(F.col("rec_date"), settings)
    )
    per_element = per_key.groupBy("stn_id", "element").agg(
        F.sum("n").alias("rows"), F.count(F.when(covered, F.lit(1))).alias("days")
    )
    elements = F.array(*[F.lit(e) for e in settings.elements])
    grid = stations.select("stn_id").distinct().select("stn_id", F.explode(elements).alias("element"))
    days_in_year = 366 if settings.baseline_year % 4 == 0 else 365
    return grid.join(per_element, ["stn_id", "element"], "left").select(
        "stn_id",
        "element",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("days", F.lit(0)) / F.lit(float(days_in_year))).alias("coverage"),
    )


def run_station_coverage(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    stations = scan_stations(tables.station_catalog(spark, data_dir))
    return station_coverage(tables.readings(spark, data_dir), stations, settings)


def latitude_band(latitude: Column, degrees: int = 30) -> Column:
    """The band of a latitude, such as "30 to 60"; "unknown" without a latitude on the globe."""
    south = F.least(F.floor(latitude / degrees) * degrees, F.lit(90 - degrees)).cast("int")
    label = F.concat_ws(" to ", south.cast("string"), (south + degrees).cast("string"))
    return F.when(latitude.between(-90, 90), label).otherwise("unknown")


def coverage_cube(readings: DataFrame, stations: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Where and when the report elements are measured: stations and station-days by month,
    element and latitude band, with every subtotal. A null month, element or band means all.

    A station-day counts for an element if its first usable value is not a missing marker. A
    station lies where its first catalogue line with a latitude says. Readings are reduced to a
    few rows per station before the subtotals multiply them.
    """
    measured = first_reading(readings.where(F.col("element").isin(*settings.elements)), settings)
    measured = measured.where(~F.col("missing") & is_baseline_day(F.col("rec_date"), settings))
    month = F.substring("rec_date", 5, 2).cast("int").alias("month")
    monthly = measured.groupBy("stn_id", month, "element").agg(F.count(F.lit(1)).alias("days"))
    located = stations.where("latitude is not null").groupBy("stn_id").agg(F.min_by("latitude", "line_no").alias("latitude"))
    return (
        monthly.join(located, "stn_id", "left")
        .withColumn("band", latitude_band(F.col("latitude")))
        .cube("month", "element", "band")
        .agg(F.countDistinct("stn_id").alias("stations"), F.sum("days").alias("station_days"))
    )


def run_coverage_cube(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return coverage_cube(tables.readings(spark, data_dir), scan_stations(tables.station_catalog(spark, data_dir)), settings)


def monthly_station_climate(wide: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per station and month: station-days, mean observed temperature, rain and snow days."""
    days = wide.where(is_baseline_day(F.col("rec_date"), settings))
    cond = condition(F.col("prcp"), F.col("snow"), F.col("snwd"), settings)
    return (
        days.select(
            "stn_id",
            F.substring("rec_date", 5, 2).cast("int").alias("month"),
            first_temperature(F.col("tavg"), F.col("tmax"), F.col("tmin")).alias("t"),
            cond.alias("condition"),
        )
        .groupBy("stn_id", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("t").alias("mean_temperature"),
            F.count(F.when(F.col("condition") == "Rain", 1)).alias("rain_days"),
            F.count(F.when(F.col("condition") == "Snow", 1)).alias("snow_days"),
        )
    )


def run_monthly_station_climate(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return monthly_station_climate(station_day_wide(tables.readings(spark, data_dir), settings), settings)


def approx_stations_per_day(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct stations with a usable reading per day, and the exact row count.

    HyperLogLog++ sketches merge across partitions, so no day's station list is ever
    collected in one place.
    """
    usable_station = F.when(value_num(F.col("value")).isNotNull(), F.col("stn_id"))
    return readings.groupBy("rec_date").agg(
        F.approx_count_distinct(usable_station, relative_error).alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def run_approx_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_stations_per_day(tables.readings(spark, data_dir))


def approx_element_quantiles(
    readings: DataFrame, accuracy: int = 10000, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Median and 0.9 quantile of each report element's usable values, from mergeable sketches.

    The rank error is at most n / accuracy, far inside one percent of n.
    """
    num = value_num(F.col("value"))
    values = readings.where(F.col("element").isin(*settings.elements)).select("element", num.alias("v"))
    values = values.where(F.col("v").isNotNull() & ~is_missing_value(F.col("v"), settings))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        values.groupBy("element")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("element", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def run_approx_element_quantiles(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return approx_element_quantiles(tables.readings(spark, data_dir), settings=settings)


def request_summary(requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests by UTC month requested, date status and warming phase."""
    parsed = parse_report_dates(requests, keep=("requested_at", "place"))
    phase = F.when(F.col("status") == "ok", warming_phase(F.col("parsed_date"), settings))
    return (
        parsed.select(
            year_month(utc_date(F.col("requested_at"))).alias("month"),
            "status",
            phase.alias("phase"),
            "place",
        )
        .groupBy("month", "status", "phase")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("place").isNull(), 1)).alias("all_places"),
            F.countDistinct("place").alias("distinct_places"),
        )
    )


def run_request_summary(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return request_summary(tables.report_requests(spark, data_dir), settings)


def station_day_anomalies(wide: DataFrame, limit: float = 5.0, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Station-days whose temperature is impossible or far from the station's own month:
    likely bad readings to check before they reach reports.

    The temperature is that of the report (average, else maximum, else minimum), over real
    baseline-year dates. Far means more than ``limit`` robust deviations from the median:
    those come from the median distance to it, at least one degree, which a few bad days
    can't widen, so months of few days flag them too. A station-month holds at most 31
    station-days, so both medians are taken over small groups however busy a station is.
    """
    days = wide.where(is_baseline_day(F.col("rec_date"), settings)).select(
        "stn_id",
        "rec_date",
        F.substring("rec_date", 5, 2).cast("int").alias("month"),
        first_temperature(F.col("tavg"), F.col("tmax"), F.col("tmin")).alias("temperature_raw"),
        temperature_source(F.col("tavg"), F.col("tmax"), F.col("tmin")).alias("temp_source"),
    ).where(F.col("temperature_raw").isNotNull())
    month = Window.partitionBy("stn_id", "month")
    t = F.col("temperature_raw")
    placed = days.withColumn("median_temperature", F.median(t).over(month))
    placed = placed.withColumn("distance", F.abs(t - F.col("median_temperature")))
    placed = placed.withColumn("deviation", F.greatest(F.median("distance").over(month) * F.lit(1.4826), F.lit(10.0)))
    score = (t - F.col("median_temperature")) / F.col("deviation")
    return placed.select(
        "stn_id", "rec_date", "temperature_raw", "temp_source", "median_temperature", "deviation", score.alias("score")
    ).where((F.abs("score") > F.lit(limit)) | ~t.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH))


def run_station_day_anomalies(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return station_day_anomalies(station_day_wide(tables.readings(spark, data_dir), settings), settings=settings)
