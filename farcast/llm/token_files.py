"""Token ids in Parquet files that allow selective reads.

One row per document, in ascending order of the document ids, with the ids in a list column.
Row groups and pages are kept small enough that a reader who wants a few documents, or only
the metadata, skips the rest through the column and page indexes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.arrow import id_lists
from farcast.llm.encoding import share_tokenizer, text_encoder
from farcast.llm.ranges import in_ranges, range_borders, range_number
from farcast.workspace import new_run_dir

FILE_SCHEMA = "doc_id long, file int, start_in_file long, n_tokens long, ids array<int>"
BATCH_BYTES = 16 << 20


def encode_documents(docs: DataFrame, end_id: int = 0, tokenizer: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of FILE_SCHEMA, range-partitioned and sorted by document id.

    ids holds the whole text's ids and then end_id; file numbers the partitions in the order
    of their ids; start_in_file counts the ids before the document in its partition. A null
    text counts as empty. Documents without an id come first; repeated ids stay, in any order.
    """
    config = share_tokenizer(docs.sparkSession, tokenizer)
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, file, start = text_encoder(config.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            held, first, size = [], 0, 0
            for at, text in enumerate(batch.column(1)):
                held.append(encoder.encode(text.as_py()) + end)
                size += len(held[-1])
                if size < BATCH_BYTES and at + 1 < batch.num_rows:
                    continue
                counts = [len(x) // 4 for x in held]
                starts = [start := start + n for n in [0, *counts[:-1]]]
                start += counts[-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(held)).cast(pa.int64()), pa.array([file] * len(held), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), id_lists(held)],
                    names=["doc_id", "file", "start_in_file", "n_tokens", "ids"],
                )
                held, first, size = [], at + 1, 0

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    borders = range_borders(rows, "doc_id", int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return in_ranges(rows, range_number("doc_id", borders), borders).sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA)


def write_token_files(encoded: DataFrame, path: str, encoding: str = "dictionary",
                      row_group_mb: int = 32, page_rows: int = 1000) -> None:
    """Write encoded documents to a new folder.

    encoding: "dictionary" stores each id as a number of as many bits as the file's distinct
    ids need; "delta" stores differences between ids, which suits ids that follow each other.
    row_group_mb and page_rows bound what a selective read has to load at least.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    (
        encoded.write.mode("errorifexists")
        .option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .option("parquet.enable.dictionary#ids.list.element", str(encoding == "dictionary").lower())
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder with start: the number of ids in all documents before each.

    The totals of the files are the only data beside the rows themselves. They are broadcast:
    there is one for each range of ids, a number set by the session and not by the data. So
    filters on doc_id and the choice of columns reach the files.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.selectExpr(
        "file", "coalesce(sum(total) over (order by file rows between unbounded preceding and 1 preceding), 0) as before"
    )
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def with_crc32(rows: DataFrame, ids_col: str = "ids") -> DataFrame:
    """The columns beside the ids, and ids_crc32: the checksum of the ids as unsigned
    little-endian 32-bit integers."""
    others = [c for c in rows.columns if c != ids_col]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others), "ids_crc32 long"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            data = lists.values.to_numpy(zero_copy_only=False).view("u1")
            at = lists.offsets.to_pylist()
            crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(crcs, pa.int64())], names=[*others, "ids_crc32"])

    return rows.select(*others, ids_col).mapInArrow(sums, schema)


def run_token_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ids of all documents, each closed by id 0, and list what the files hold."""
    path = out_dir or new_run_dir(spark, "token-files")
    write_token_files(encode_documents(tables.read_table(spark, data_dir, "documents")), path)
    return with_crc32(read_token_files(spark, path))
