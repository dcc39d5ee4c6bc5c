"""Looking back at readings: every value a reading has had, and what failed ones change."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast import tables
from farcast.functions.dates import is_baseline_day
from farcast.functions.text import strip_blanks
from farcast.operators.first import first_reading
from farcast.plans import report as rp
from farcast.plans.feed import KEY, classified_lines, feed_candidates
from farcast.plans.many_dates import VALUE_COLUMNS, day_weather, place_day_values
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.workspace import new_run_dir


def reading_history(readings: DataFrame, feed: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per period in which a station, day and element had one value.

    The first usable reading counts from the start (valid_from null). Each arrival of feed
    files then brings the value of its last valid line by file name and line number; a value
    equal to the current one opens no new period. valid_to is null while a value is current.
    """
    start = first_reading(readings, settings).select(
        *KEY, "value", F.lit("readings").alias("source"), F.lit(None).cast("timestamp").alias("valid_from")
    )
    arrivals = feed_candidates(classified_lines(feed, settings)).groupBy(*KEY, "arrived_at").agg(
        F.max(F.struct("file_name", "line_no", "value")).alias("last")
    )
    brought = arrivals.select(*KEY, "last.value", F.lit("feed").alias("source"), F.col("arrived_at").alias("valid_from"))
    in_time = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("valid_from"))
    values = start.unionByName(brought).withColumn("before", F.lag("value").over(in_time))
    periods = values.where("before is null or before != value").drop("before")
    return periods.withColumn("valid_to", F.lead("valid_from").over(in_time))


def run_reading_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the history of all readings as a table and return it as read back."""
    path = out_dir or new_run_dir(spark, "reading-history")
    sinks.replace_table(reading_history(tables.readings(spark, data_dir), tables.reading_feed(spark, data_dir), settings), path)
    return spark.read.parquet(path)


def quality_flag_impact(inputs: rp.ReportInputs, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Place-days whose weather changes when readings that failed quality control are left out.

    A reading failed when its q_flag is neither null nor blank; the next usable one takes its
    place. The clean_ columns hold what is left, nulls where no temperature remains.
    """
    passed = inputs.readings.where(F.coalesce(strip_blanks(F.col("q_flag")), F.lit("")) == "")
    every = place_day_values(inputs, settings).where(is_baseline_day(F.col("rec_date"), settings))
    clean = place_day_values(replace(inputs, readings=passed), settings)
    clean = clean.select("place", "rec_date", *(F.col(c).alias(f"clean_{c}") for c in VALUE_COLUMNS))
    before, after = day_weather("", settings), day_weather("clean_", settings)
    shown = ("temperature", "temp_source", "condition")
    rows = every.join(clean, ["place", "rec_date"], "left").select(
        "place", F.col("rec_date").alias("day_key"), *(before[c].alias(c) for c in shown), *(after[c].alias(f"clean_{c}") for c in shown)
    )
    same = F.lit(True)
    for c in shown:
        same = same & F.col(c).eqNullSafe(F.col(f"clean_{c}"))
    return rows.where(~same)


def run_quality_flag_impact(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return quality_flag_impact(rp.load_inputs(spark, data_dir), settings)
