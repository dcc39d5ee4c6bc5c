"""Reports as they would have been given at an earlier time.

A reading has periods in which it had one value (reading_history). Folded over the stations of
a place, they become versions of the place's day: the six element values and the time from which
they were known. A request meets the one version that was current when it was made, so a report
given out earlier can be reproduced although later files have corrected its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast.functions.dates import baseline_day_key
from farcast.functions.values import null_if_missing
from farcast.plans import report as rp
from farcast.plans.audits import reading_history
from farcast.plans.many_dates import PLACE_COLUMNS, REQUEST_COLUMNS, request_grid
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks

KNOWN_COLUMNS = ("request_id", "place", "known_at", *(c for c in REQUEST_COLUMNS if c not in ("request_id", "place")))
ALWAYS, NEVER = "timestamp '0001-01-02 00:00:00'", "timestamp '9999-12-30 00:00:00'"


def place_day_versions(
    history: DataFrame, matches: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, by_name: bool = False
) -> DataFrame:
    """place, rec_date, since, until and the six element values known in between.

    Places with the same station name have the same versions. by_name gives these once, with
    the name instead of the places.

    Of a place's stations with a known reading of an element, the smallest id counts; a chosen
    missing marker becomes null. Only days on which a correction arrived have several versions.
    """
    periods = history.where(F.col("element").isin(*settings.elements)).select(
        "stn_id", "rec_date", "element", "value",
        F.coalesce("valid_from", F.expr(ALWAYS)).alias("since"), F.coalesce("valid_to", F.expr(NEVER)).alias("until"),
    )
    named = periods.join(matches.select("name", "stn_id").distinct(), "stn_id")
    days = named.groupBy("name", "rec_date").agg(F.collect_list(F.struct("element", "stn_id", "value", "since", "until")).alias("periods"))
    days = days.withColumn("changes", F.array_sort(F.array_distinct("periods.since")))

    def version(since: Column, number: Column) -> Column:
        def known(element: str) -> Column:
            current = F.filter("periods", lambda p: (p["element"] == element) & (p["since"] <= since) & (since < p["until"]))
            chosen = F.array_min(F.transform(current, lambda p: F.struct(p["stn_id"], p["value"])))["value"]
            return null_if_missing(chosen, settings).alias(element.lower())

        until = F.coalesce(F.get("changes", number + 1), F.expr(NEVER))
        return F.struct(since.alias("since"), until.alias("until"), *map(known, settings.elements))

    versions = days.select("name", "rec_date", F.inline(F.transform("changes", version)))
    return versions if by_name else versions.join(matches.select("place", "name").distinct(), "name").drop("name")


def reports_as_known(
    inputs: rp.ReportInputs, feed: DataFrame, requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Report measures for every request and place, and the requests that can't be answered.

    requests has a time known_at beside its usual columns: only readings known then count, one
    that arrived at that very time included. Requests look for versions by their place's station
    name: the versions lie by name and day already and aren't repeated and moved for each place.
    """
    versions = place_day_versions(reading_history(inputs.readings, feed, settings), inputs.matches, settings, by_name=True)
    grid, quarantine = request_grid(requests, inputs.places, settings, ("known_at",), (*PLACE_COLUMNS, "name"))
    asked = grid.withColumn("rec_date", baseline_day_key(F.col("report_date"), settings)).alias("a")
    current = versions.alias("v")
    same_day = (F.col("a.name") == F.col("v.name")) & (F.col("a.rec_date") == F.col("v.rec_date"))
    met = asked.join(current, same_day & F.expr("since <= known_at and known_at < until"), "left")
    values = met.select("a.*", *(e.lower() for e in settings.elements))
    return rp.derive_report(values.drop("name"), settings), quarantine


def write_reports_as_known(
    spark: SparkSession, inputs: rp.ReportInputs, feed: DataFrame, requests: DataFrame, out_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Answer all requests as known then; return the answers with a valid pressure.

    Writes answers/ (pressure_ok tells which rows are held back for an invalid pressure) and
    request_quarantine/ (requests with an invalid date or an unknown place, with the reason).
    """
    frame, quarantine = reports_as_known(inputs, feed, requests, settings)
    sinks.replace_table(quarantine, f"{out_dir}/request_quarantine")
    answers = frame.select(*KNOWN_COLUMNS, "pressure_ok")
    sinks.replace_table(answers, f"{out_dir}/answers", "report_date")
    return spark.read.schema(answers.schema).parquet(f"{out_dir}/answers").where("pressure_ok").select(*KNOWN_COLUMNS)
