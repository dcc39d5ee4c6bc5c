"""Writers for report text and partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a new folder of part files, without a header.

    Fails, leaving the folder untouched, if it already exists.
    """
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


FILES_PER_PARTITION_CONF = "farcast.write.filesPerPartition"


def files_per_partition(df: DataFrame) -> int:
    """Files to write per partition value when set in the session (0 when not set).

    Without the setting, adaptive execution sizes the writing tasks itself (see
    cluster_for_write); set it only to force a fixed spread.
    """
    return int(df.sparkSession.conf.get(FILES_PER_PARTITION_CONF, "0"))


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...], small: bool = False) -> DataFrame:
    """Shuffle rows so that each partition value is written by a few, well-sized tasks.

    Without this, every task writes one small file per partition value it happens to
    hold. By default the shuffle is a rebalance on the partition columns: adaptive
    execution then splits a value whose data exceeds the advisory partition size into
    several tasks (a day of a large fact table is written by many tasks in parallel, one
    file each) and merges values that are small, so file sizes follow the data instead
    of a fixed count. Use that for tables where one value's rows grow with the readings
    (a day of readings, of merged readings, of answers to requests).

    small=True is for tables where a value holds a bounded amount of data: rows per place
    or per station (a report date of the backfill, a station-day day) or a side output
    such as a quarantine. Rows are then hashed on the partition values over a fixed number
    of tasks, so that many small partitions are written in parallel, one task each,
    rather than merged into one task that writes them in turn. With
    farcast.write.filesPerPartition set, rows of a value are spread over that many
    buckets by a hash of the whole row.
    """
    if not partition_by:
        return df
    n = files_per_partition(df)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n <= 0:
        return df.repartition(tasks, *partition_by) if small else df.hint("rebalance", *partition_by)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return df.repartition(tasks, *partition_by, bucket)


def replace_partitions(df: DataFrame, path: str, *partition_by: str, small: bool = False) -> None:
    """Write df partitioned by the given columns, replacing only the partitions it holds.

    A rerun of the same input replaces what an earlier, possibly interrupted, run wrote
    instead of appending to it.
    """
    (
        cluster_for_write(df, partition_by, small)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, *partition_by: str, small: bool = False) -> None:
    """Write df as the whole table at path, replacing any earlier content."""
    writer = cluster_for_write(df, partition_by, small).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_whole_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """replace_table, followed by a record beside the table that it is complete."""
    replace_table(df, path, *partition_by)
    replace_table(df.sparkSession.range(1), f"{path}_complete")


def read_whole_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table written by replace_whole_table; None if it was never finished."""
    if read_parquet_if_exists(spark, f"{path}_complete") is None:
        return None
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
