"""Reproducible draws keyed by content, not by partitioning.

A draw hashes the seed, a purpose label and the row's key with MD5 and reads the first
eight hex digits as an unsigned integer. Unlike ``rand(seed)``, the result is the same
however the data is split into partitions, and any other engine can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farcast.functions.dates import yyyymmdd
from farcast.settings import DEFAULT_SETTINGS, ReportSettings


def hash_draw(key: Column, n: int | Column) -> Column:
    """Unsigned value of the first 8 hex digits of md5(key), modulo n."""
    top = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return top % (n if isinstance(n, Column) else F.lit(n))


def place_draw(
    salt: str, n: int, place: Column, date: Column, settings: ReportSettings = DEFAULT_SETTINGS
) -> Column:
    """Draw for a place on a report date: md5 of 'seed|salt|place|yyyyMMdd'."""
    key = F.concat_ws("|", F.lit(str(settings.seed)), F.lit(salt), place, yyyymmdd(date))
    return hash_draw(key, n)


def request_date_draw(request_id: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """A date inside the warming window for a request: md5 of 'seed|date|request_id'."""
    key = F.concat_ws("|", F.lit(str(settings.seed)), F.lit("date"), request_id.cast("string"))
    offset = hash_draw(key, settings.window_days).cast("int")
    return F.date_add(F.lit(settings.window_start), offset)


def run_date(run: int, settings: ReportSettings = DEFAULT_SETTINGS):
    """The sampled report date of a numbered run, computed like a request's date."""
    import datetime as dt
    import hashlib

    digest = hashlib.md5(f"{settings.seed}|date|{run}".encode()).hexdigest()
    return settings.window_start + dt.timedelta(days=int(digest[:8], 16) % settings.window_days)
