"""Rows in ranges of a whole-number id, cut without reading anything but the ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000


def range_borders(rows: DataFrame, id_col: str, ranges: int) -> list[int]:
    """The first id of each range after the first, ascending; ids of the table, at most
    ranges - 1, that cut it into parts of about equal size.

    Quantiles are computed as doubles, which can't tell large ids apart: they only say where to
    cut, and the smallest id of each part is then its border.
    """
    shares = [i / ranges for i in range(1, ranges)]
    ids = rows.select(F.col(id_col).cast("long").alias("id")).where("id is not null")
    cuts = ids.agg(F.percentile_approx("id", shares, ACCURACY)).first()[0] if shares else None
    firsts = ids.withColumn("range", range_number("id", sorted(set(cuts or [])))).groupBy("range").agg(F.min("id").alias("id")).collect()
    return sorted(r["id"] for r in firsts)[1:]


def range_number(id_col: str, borders: list[int], first: int = 0) -> Column:
    """The number of an id's range, found by halving the borders; ids that are null come first."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return F.when(F.col(id_col) >= F.lit(borders[middle]).cast("long"), range_number(id_col, borders[middle + 1 :], first + middle + 1)).otherwise(
        range_number(id_col, borders[:middle], first)
    )


def in_ranges(rows: DataFrame, number: Column, borders: list[int]) -> DataFrame:
    """Each range in the partition of its number."""
    return rows.repartitionById(len(borders) + 1, number)
