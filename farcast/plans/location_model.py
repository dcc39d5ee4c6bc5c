"""Daily average temperature learned from location and date alone.

A linear model of seasonal waves whose size and level depend on latitude and elevation. It is
judged on stations it never saw: stations are dealt into folds by a hash of their id, and each
fold is predicted by a model fitted to the others.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast.functions.dates import is_baseline_day
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW
from farcast.operators.first import station_day_wide
from farcast.plans import report as rp
from farcast.plans.fills import located_stations, with_location
from farcast.plans.many_dates import baseline_day_keys
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.workspace import new_run_dir

FOLDS = 5
LOWEST, HIGHEST = -500.0, 9000.0  # metres; elevations beyond are taken as these


def with_features(rows: DataFrame) -> DataFrame:
    """Add the vector of features from latitude, elevation (null: sea level) and rec_date."""
    angle = F.dayofyear(F.to_date("rec_date", "yyyyMMdd")) * F.lit(2 * math.pi / 365.25)
    north = F.sin(F.radians("latitude"))
    height = F.least(F.greatest(F.coalesce("elevation", F.lit(0.0)), F.lit(LOWEST)), F.lit(HIGHEST)) / 1000
    places, waves = (F.lit(1.0), north, north * north, height), (F.lit(1.0), F.sin(angle), F.cos(angle))
    products = [p * w for p in places for w in waves][1:]
    names = [f"feature_{i}" for i in range(len(products))]
    rows = rows.select("*", *(p.alias(n) for p, n in zip(products, names)))
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).drop(*names)


def known_averages(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """stn_id, rec_date, actual, fold and features of plausible averages of located stations."""
    usable = is_baseline_day(F.col("rec_date"), settings) & F.col("tavg").between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
    rows = station_day_wide(inputs.readings, settings).where(usable).join(located_stations(inputs.stations), "stn_id")
    fold = F.pmod(F.xxhash64("stn_id"), F.lit(FOLDS)).cast("int")
    return with_features(rows.select("stn_id", "rec_date", F.col("tavg").alias("actual"), fold.alias("fold"), "latitude", "elevation"))


def fit(rows: DataFrame):
    """The model fitted to actual, or None without rows."""
    if rows.isEmpty():
        return None
    return LinearRegression(labelCol="actual", predictionCol="predicted", regParam=1e-3, solver="normal").fit(rows)


def predict(model, rows: DataFrame) -> DataFrame:
    return rows.withColumn("predicted", F.lit(None).cast("double")) if model is None else model.transform(rows)


def run_learn_temperature_from_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Known averages with the prediction of a model that did not see their station.

    out_dir receives model/, fitted to all stations, and places/, its prediction for every
    located place on every baseline day. Where no other fold has stations predicted is null.
    """
    out_dir = out_dir or new_run_dir(spark, "location-model")
    inputs = rp.load_inputs(spark, data_dir)
    rows = known_averages(inputs, settings).checkpoint()
    whole = fit(rows)
    if whole is not None:
        whole.write().overwrite().save(f"{out_dir}/model")
    days = F.array(*map(F.lit, baseline_day_keys(settings)))
    grid = with_location(inputs.places).select("place", "latitude", "elevation", F.explode(days).alias("rec_date"))
    sinks.replace_table(predict(whole, with_features(grid)).select("place", "rec_date", "predicted"), f"{out_dir}/places")
    judged = [predict(fit(rows.where(F.col("fold") != k)), rows.where(F.col("fold") == k)) for k in range(FOLDS)]
    result = judged[0].select("stn_id", "rec_date", "actual", "predicted")
    for more in judged[1:]:
        result = result.unionByName(more.select("stn_id", "rec_date", "actual", "predicted"))
    return result
