"""Learned helpers: a linear average-temperature imputer, nearest stations and climate types."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day
from farcast.functions.measures import first_temperature
from farcast.functions.values import PLAUSIBLE_HIGH, PLAUSIBLE_LOW, PLAUSIBLE_RAIN
from farcast.operators.first import station_day_wide
from farcast.operators.graph import identity_groups
from farcast.operators.nearest import nearest_by_grid
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources.catalog import scan_stations
from farcast.sources.places import report_places, scan_places

def _plausible(c):
    return c.isNotNull() & (c >= PLAUSIBLE_LOW) & (c <= PLAUSIBLE_HIGH)


def training_rows(wide: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    t, hi, lo = F.col("tavg"), F.col("tmax"), F.col("tmin")
    return wide.where(is_baseline_day(F.col("rec_date"), settings) & _plausible(t) & _plausible(hi) & _plausible(lo))


def fit_tavg(wide: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> dict:
    """Ordinary least squares of tavg on tmax and tmin, in one pass over the data.

    A single distributed aggregation returns the count, the means and the population
    (co)variances, which Spark merges across tasks in a numerically stable way. The driver
    solves the fixed-size 2x2 normal equations of the centred problem; the residual sum of
    squares follows from the same moments, so no second pass is needed.
    """
    rows = training_rows(wide, settings).select(
        F.col("tavg").alias("y"), F.col("tmax").alias("u"), F.col("tmin").alias("v")
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("u").alias("mu"), F.avg("v").alias("mv"),
        F.covar_pop("u", "u").alias("uu"), F.covar_pop("u", "v").alias("uv"),
        F.covar_pop("v", "v").alias("vv"), F.covar_pop("u", "y").alias("uy"),
        F.covar_pop("v", "y").alias("vy"), F.covar_pop("y", "y").alias("yy"),
    ).first()
    n = int(m["n"])
    if n < 3:
        return {"n": n, "a": None, "b": None, "c": None, "rmse": None}
    gram = np.array([[m["uu"], m["uv"]], [m["uv"], m["vv"]]], dtype=float)
    rhs = np.array([m["uy"], m["vy"]], dtype=float)
    b, c = np.linalg.lstsq(gram, rhs, rcond=None)[0]
    a = m["my"] - b * m["mu"] - c * m["mv"]
    # Mean squared residual of the centred fit, expanded in the moments.
    mse = (
        m["yy"] - 2 * b * m["uy"] - 2 * c * m["vy"]
        + b * b * m["uu"] + 2 * b * c * m["uv"] + c * c * m["vv"]
    )
    return {"n": n, "a": float(a), "b": float(b), "c": float(c), "rmse": float(np.sqrt(max(mse, 0.0)))}


def run_learn_tavg_from_extremes(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    model = fit_tavg(station_day_wide(tables.readings(spark, data_dir), settings), settings)
    return spark.createDataFrame([model], "n bigint, a double, b double, c double, rmse double")


def impute_tavg(wide: DataFrame, model: dict) -> DataFrame:
    """Predicted tavg for station-days with a plausible tmax and tmin but no tavg."""
    hi, lo = F.col("tmax"), F.col("tmin")
    rows = wide.where(F.col("tavg").isNull() & _plausible(hi) & _plausible(lo))
    if model["a"] is None:
        return rows.select("stn_id", "rec_date", F.lit(None).cast("double").alias("predicted_tavg")).limit(0)
    pred = F.lit(model["a"]) + F.lit(model["b"]) * hi + F.lit(model["c"]) * lo
    return rows.select("stn_id", "rec_date", pred.alias("predicted_tavg"))


def run_impute_tavg_learned(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    wide = station_day_wide(tables.readings(spark, data_dir), settings).checkpoint()
    return impute_tavg(wide, fit_tavg(wide, settings))


def run_nearest_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's geographically nearest catalogued station."""
    places = report_places(scan_places(tables.place_list(spark, data_dir))).where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.abs(F.col("latitude")) <= 90)
    )
    stations = scan_stations(tables.station_catalog(spark, data_dir)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.abs(F.col("latitude")) <= 90)
    )
    return nearest_by_grid(places, stations)


def run_station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_groups(scan_stations(tables.station_catalog(spark, data_dir)))


def monthly_profiles(wide: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per station: mean temperature and mean precipitation of each month, as columns.

    Implausible values count as missing.
    """
    temperatures = [F.when(_plausible(F.col(c)), F.col(c)) for c in ("tavg", "tmax", "tmin")]
    days = wide.where(is_baseline_day(F.col("rec_date"), settings)).select(
        "stn_id",
        F.substring("rec_date", 5, 2).cast("int").alias("month"),
        first_temperature(*temperatures).alias("t"),
        F.when(F.col("prcp").between(0.0, PLAUSIBLE_RAIN), F.col("prcp")).alias("prcp"),
    )
    aggs = []
    for m in range(1, 13):
        aggs.append(F.avg(F.when(F.col("month") == m, F.col("t"))).alias(f"t{m:02d}"))
        aggs.append(F.avg(F.when(F.col("month") == m, F.col("prcp"))).alias(f"p{m:02d}"))
    return days.groupBy("stn_id").agg(*aggs)


def cluster_climates(profiles: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """k-means climate types over standardised monthly profiles (Spark ML, distributed).

    Months a station never reported take the overall mean of that month, so a gap does not
    pull a station towards zero. Returns stn_id, cluster and the profile summary.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = [c for c in profiles.columns if c != "stn_id"]
    means = profiles.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    filled = profiles.select(
        "stn_id", *[F.coalesce(F.col(c), F.lit(means[c] if means[c] is not None else 0.0)).alias(c) for c in features]
    )
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    out = model.transform(data)
    temps = [F.col(f"t{m:02d}") for m in range(1, 13)]
    precs = [F.col(f"p{m:02d}") for m in range(1, 13)]
    return out.select(
        "stn_id",
        F.col("cluster").cast("int").alias("cluster"),
        (sum(temps) / F.lit(12.0)).alias("mean_temperature"),
        F.greatest(*temps).alias("warmest_month_temperature"),
        F.least(*temps).alias("coldest_month_temperature"),
        (sum(precs) / F.lit(12.0)).alias("mean_precipitation"),
    )


def run_cluster_station_climates(
    spark: SparkSession, data_dir: str, k: int = 6, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    profiles = monthly_profiles(station_day_wide(tables.readings(spark, data_dir), settings), settings)
    return cluster_climates(profiles.checkpoint(), k)
