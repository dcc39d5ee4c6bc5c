"""The source text files, read by path in file order.

A source is one file or a folder of parts, which count in the order of their names. Spark
reads large files in blocks, so the order of the lines comes from each block's place in its
file, and the tables' line numbers are any numbers that grow with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast.functions.text import csv_fields, drop_trailing_cr, empty_to_null, field
from farcast.tables import READINGS_COLUMNS


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """line, and number, which grows in file order over all parts.

    Within a block Spark numbers the lines as it reads them; the blocks, few beside the lines,
    are ranked by file name and start.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"),
    )
    blocks = lines.groupBy("file", "start").agg(F.min("id").alias("first"))
    rank = F.row_number().over(Window.orderBy("file", "start")).cast("long")
    blocks = blocks.select("file", "start", "first", rank.alias("rank"))
    number: Column = F.shiftleft("rank", 33) + F.col("id") - F.col("first")
    return lines.join(F.broadcast(blocks), ["file", "start"]).select(number.alias("number"), "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue or place list as line_no and line."""
    return numbered_lines(spark, path).select(F.col("number").alias("line_no"), "line")


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Headerless observation lines split into the columns of readings; empty fields are null."""
    rows = numbered_lines(spark, path).where("line != ''").select("number", csv_fields(drop_trailing_cr(F.col("line"))).alias("parts"))
    columns = [empty_to_null(field(F.col("parts"), i)).alias(name) for i, name in enumerate(READINGS_COLUMNS[1:])]
    return rows.select(F.col("number").alias("seq"), *columns)
