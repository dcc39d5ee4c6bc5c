"""Joining raw readings to a dimension without moving the readings when possible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farcast.workspace import new_run_dir


def join_dimension(readings: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join readings to dim, which is written once so that Spark knows its size in bytes.

    Below spark.sql.autoBroadcastJoinThreshold it is then broadcast and the readings stay
    where they are, so a station that holds a large share of the rows does not end up in one
    task. Beyond it the join shuffles, and adaptive execution splits skewed partitions.
    """
    spark, path = dim.sparkSession, new_run_dir(dim.sparkSession, "dimension")
    dim.write.parquet(path)
    return readings.join(spark.read.schema(dim.schema).parquet(path), on, how)
