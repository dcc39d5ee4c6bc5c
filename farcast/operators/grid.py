"""Grids of places and dates: the rows a report must produce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Hash rows over the session's shuffle partition count before a generator multiplies them.

    A place table is small and often one partition; each place row then becomes hundreds
    or thousands of grid rows, and every grid row carries draws and arithmetic. Moving the
    few seed rows first puts that work in many tasks instead of one, at the cost of
    shuffling the seed rows only. An explicit count keeps adaptive execution from merging
    the tiny shuffle back into a single task, and partitioning on a hash of the keys rather
    than the keys themselves keeps the optimizer from dropping it as redundant after an
    aggregation on the same keys (whose own small shuffle adaptive execution does merge).
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, F.xxhash64(*keys))


def with_every_place(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Each row once with each place: an equi-join on a bucket of the place's name.

    Each row goes to every bucket and each place to one, so the pairs spread over as many
    tasks as there are shuffle partitions, whatever dates the rows ask for.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_buckets = places.withColumn("place_bucket", F.pmod(F.xxhash64("place"), F.lit(buckets)).cast("int"))
    spread = rows.withColumn("place_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread.join(in_buckets, "place_bucket").drop("place_bucket")
