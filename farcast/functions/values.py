"""Reading values: from raw text to numbers, with the missing marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farcast.settings import DEFAULT_SETTINGS, ReportSettings

# Optional blanks, optional sign, ASCII digits, optional decimal point followed by ASCII
# digits, optional blanks.
_READING = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


# Plausible range of a daily temperature in tenths of a degree, and the largest plausible
# daily precipitation in tenths of a millimetre; beyond them a value is a sentinel or absurd.
PLAUSIBLE_LOW, PLAUSIBLE_HIGH = -900.0, 600.0
PLAUSIBLE_RAIN = 20_000.0


def value_num(value: Column) -> Column:
    """The numeric reading, or null when the text is not a plain signed decimal.

    Blanks around the number are ignored (the cast trims them; the pattern admits only
    blanks and the number itself). Text such as NaN, T, 1,5, 1O2 or non-ASCII
    digits gives null. Adding 0.0 turns a negative zero into zero.
    """
    return F.when(value.rlike(_READING), value.cast("double") + F.lit(0.0))


def is_missing_value(num: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """True when a usable number is one of the missing markers (-999 by default)."""
    return num.isin(*[float(v) for v in settings.missing_values])


def null_if_missing(num: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    return F.when(~is_missing_value(num, settings), num)
