"""Filling missing temperatures from the nearest station, and how good each way of filling is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day
from farcast.functions.draws import place_draw
from farcast.functions.measures import flat_warming, rescale
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from farcast.operators.first import station_day_wide
from farcast.operators.nearest import nearest_by_grid
from farcast.plans import report as rp
from farcast.plans.many_dates import place_day_weather
from farcast.plans.models import fit_tavg
from farcast.plans.table_jobs import temperature_fallback
from farcast.settings import DEFAULT_SETTINGS, ReportSettings

# Side of the first cubes of a search among one day's stations, in Earth radii (about 320 km):
# only a part of all stations reports a temperature on a day.
DAY_CELL = 0.05


def with_location(rows: DataFrame) -> DataFrame:
    return rows.where("longitude is not null and abs(latitude) <= 90")


def located_stations(stations: DataFrame) -> DataFrame:
    """stn_id, latitude, longitude and elevation from each station's first line, if it has a place on the globe."""
    first = stations.groupBy("stn_id").agg(F.min(F.struct("line_no", "latitude", "longitude", "elevation")).alias("first"))
    return with_location(first.select("stn_id", "first.latitude", "first.longitude", "first.elevation"))


def daily_donors(wide: DataFrame, stations: DataFrame) -> DataFrame:
    """Located stations with a plausible temperature, per day."""
    plausible = F.col("temperature_raw").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    return temperature_fallback(wide).where(plausible).join(located_stations(stations), "stn_id")


def nearest_donors(points: DataFrame, donors: DataFrame, others_only: bool = False) -> DataFrame:
    """The nearest donor of each point (place, rec_date, latitude, longitude) on its day."""
    stations = donors.select("stn_id", "rec_date", "latitude", "longitude", F.lit("").alias("name"), F.lit(0).alias("line_no"))
    nearest = nearest_by_grid(points, stations, DAY_CELL, ("rec_date",), others_only).drop("station_name")
    return nearest.join(donors.select("stn_id", "rec_date", "temperature_raw", "temp_source"), ["stn_id", "rec_date"])


def complete_place_temperatures(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A temperature for every place and baseline day: its own, or else the nearest station's.

    stn_id and distance_km tell where a borrowed one comes from. All is null where the place
    has no location or no station reported on that day.
    """
    weather = place_day_weather(inputs, settings).select("place", "day_key", "temperature", "temp_source").checkpoint()
    donors = daily_donors(station_day_wide(inputs.readings, settings), inputs.stations).checkpoint()
    places = with_location(inputs.places).select("place", "latitude", "longitude")
    gaps = weather.where("temperature is null").select("place", F.col("day_key").alias("rec_date")).join(places, "place")
    borrowed = nearest_donors(gaps, donors).select(
        "place", F.col("rec_date").alias("day_key"), "stn_id", "distance_km",
        rescale(flat_warming(F.col("temperature_raw"), settings), settings).alias("lent"), F.col("temp_source").alias("lent_source"),
    )
    return weather.join(borrowed, ["place", "day_key"], "left").select(
        "place", "day_key", F.coalesce("temperature", "lent").alias("temperature"),
        F.coalesce("temp_source", "lent_source").alias("temp_source"), "stn_id", "distance_km",
    )


def run_complete_place_temperatures(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return complete_place_temperatures(rp.load_inputs(spark, data_dir), settings)


def compare_temperature_fills(readings: DataFrame, stations: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Errors of three ways to estimate a daily average, in the readings' unit.

    Each known average is estimated from the nearest other station of the day, from the day's
    extremes by the linear model, and by the report's random draw. n counts the values that a
    way can estimate.
    """
    wide = station_day_wide(readings, settings).checkpoint()
    model = fit_tavg(wide, settings)
    known = wide.where(is_baseline_day(F.col("rec_date"), settings) & F.col("tavg").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH))
    points = known.join(located_stations(stations), "stn_id").select(F.col("stn_id").alias("place"), "rec_date", "latitude", "longitude")
    nearest = nearest_donors(points, daily_donors(wide, stations).checkpoint(), others_only=True)
    nearest = nearest.select(F.col("place").alias("stn_id"), "rec_date", F.col("temperature_raw").alias("nearest"))
    extremes = F.lit(None).cast("double")
    if model["a"] is not None:
        usable = F.col("tmax").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH) & F.col("tmin").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
        extremes = F.when(usable, F.lit(model["a"]) + F.lit(model["b"]) * F.col("tmax") + F.lit(model["c"]) * F.col("tmin"))
    day = F.to_date("rec_date", "yyyyMMdd")
    drawn = 10.0 * (F.lit(settings.impute_low) + place_draw("temp", settings.impute_span, F.col("stn_id"), day, settings))
    estimates = known.join(nearest, ["stn_id", "rec_date"], "left").select(
        "tavg", "nearest", extremes.alias("extremes"), drawn.alias("random")
    )
    methods = ("nearest", "extremes", "random")
    errors = estimates.agg(*(
        F.struct(
            F.lit(m).alias("method"), F.count(m).alias("n"), F.avg(F.abs(F.col(m) - F.col("tavg"))).alias("mean_abs_error"),
            F.sqrt(F.avg(F.pow(F.col(m) - F.col("tavg"), 2))).alias("rmse"),
        ).alias(m) for m in methods
    ))
    return errors.select(F.inline(F.array(*methods)))


def run_compare_temperature_fills(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    inputs = rp.load_inputs(spark, data_dir)
    return compare_temperature_fills(inputs.readings, inputs.stations, settings)
