"""Calendar expressions: report dates, baseline-day keys and the warming window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farcast.settings import DEFAULT_SETTINGS, ReportSettings

_EIGHT_DIGITS = r"^[0-9]{8}$"


def parse_yyyymmdd(text: Column) -> Column:
    """A date from exactly eight ASCII digits forming a real proleptic Gregorian date.

    Nothing is trimmed; anything else gives null.
    """
    return F.when(text.rlike(_EIGHT_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def date_status(text: Column) -> Column:
    """missing for null text, ok for a valid yyyyMMdd date, invalid otherwise."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(parse_yyyymmdd(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def is_baseline_day(text: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """True when a reading's day key is a real date of the baseline year."""
    return (F.substring(text, 1, 4) == F.lit(str(settings.baseline_year))) & parse_yyyymmdd(
        text
    ).isNotNull()


def yyyymmdd(date: Column) -> Column:
    """Render a date as yyyyMMdd text, independent of the session time zone."""
    return F.concat(
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def baseline_day_key(date: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """The reading key of the same month and day in the baseline year.

    Only the year changes, so 29 February gives a key that matches no reading.
    """
    return F.concat(
        F.lit(str(settings.baseline_year)),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def whole_months(a: Column, b: Column) -> Column:
    """Whole calendar months from a to b (a <= b).

    m counts month boundaries; one is taken off when adding m months to a, with the day
    clipped to the month's end, lands after b.
    """
    m = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    return (m - F.when(F.add_months(a, m) > b, 1).otherwise(0)).cast("int")


def _window(settings: ReportSettings) -> tuple[Column, Column]:
    return F.lit(settings.window_start), F.lit(settings.window_end)


def warming_phase(date: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """before, during or after the warming window; both boundaries count as during."""
    start, end = _window(settings)
    return (
        F.when(date < start, F.lit("before"))
        .when(date <= end, F.lit("during"))
        .when(date > end, F.lit("after"))
    )


def months_to_boundary(date: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Whole months until the start (before), until the end (during) or since the end."""
    start, end = _window(settings)
    return (
        F.when(date < start, whole_months(date, start))
        .when(date <= end, whole_months(date, end))
        .when(date > end, whole_months(end, date))
    )


def impact_months(date: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """0 before the window, the months remaining during it, and 36 after it."""
    start, end = _window(settings)
    full = whole_months(start, end)
    return (
        F.when(date < start, F.lit(0))
        .when(date <= end, whole_months(date, end))
        .when(date > end, full)
        .cast("int")
    )


def elapsed_months(date: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Whole months since the window start, held at 0 before it and at the total after it."""
    start, end = _window(settings)
    return whole_months(start, F.least(F.greatest(date, start), end))
