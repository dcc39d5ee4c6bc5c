"""Text rendering of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column, label: str | None = None) -> Column:
    """Two decimals, halves away from zero, with an optional unit label after a space.

    Java's %.2f rounds from the shortest decimal form of the double, so 1.005 gives 1.01
    and 0.125 gives 0.13. A null number gives an empty string without the label.
    """
    text = F.format_string("%.2f" if label is None else f"%.2f {label}", x.cast("double"))
    return F.when(x.isNull(), F.lit("")).otherwise(text)


def era_time(report_time: Column, prefix: str) -> Column:
    """The era prefix written straight before the date and time."""
    return F.concat(F.lit(prefix), report_time)


def time_of_day(date: Column, minute: Column) -> Column:
    """yyyy-MM-dd HH:mm:00 for a date plus a minute of the day.

    Built from text so that far-future years and the session time zone do not matter.
    """
    return F.concat(
        date.cast("string"),
        F.lit(" "),
        F.lpad((minute / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((minute % 60).cast("string"), 2, "0"),
        F.lit(":00"),
    )
