"""Report requests: dates to parse, dates to sample, places to resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.functions.dates import date_status, parse_yyyymmdd
from farcast.functions.draws import request_date_draw
from farcast.settings import DEFAULT_SETTINGS, ReportSettings


def parse_report_dates(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """request_id, parsed_date and status (ok, missing or invalid) for every request.

    keep names further columns that stay.
    """
    text = F.col("report_date")
    return requests.select(
        "request_id",
        parse_yyyymmdd(text).alias("parsed_date"),
        date_status(text).alias("status"),
        *keep,
    )


def sample_report_dates(requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A reproducible date inside the warming window for each request that names none."""
    return requests.where(F.col("report_date").isNull()).select(
        "request_id", request_date_draw(F.col("request_id"), settings).alias("report_date")
    )


def resolved_requests(requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every request with its status and effective date: the parsed one, or a sampled one.

    keep names further columns that stay.
    """
    text = F.col("report_date")
    status = date_status(text)
    effective = F.when(status == "ok", parse_yyyymmdd(text)).when(
        status == "missing", request_date_draw(F.col("request_id"), settings)
    )
    return requests.select(
        "request_id",
        "requested_at",
        "place",
        status.alias("status"),
        effective.alias("report_date"),
        *keep,
    )
