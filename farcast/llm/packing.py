"""Packing documents into training sequences of a fixed length with minimum bin slack.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as a sequence has tokens. The plan is therefore made from a small histogram: take the
longest piece left, find by a bitset subset-sum over the lengths left the combination that
fills the sequence best, and remove that combination as often as the pieces last. Each piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.arrow import id_lists
from farcast.llm.encoding import share_tokenizer, text_encoder
from farcast.llm.token_files import with_crc32
from farcast.workspace import new_run_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, task int, rank long, ids array<int>"
BATCH_BYTES = 16 << 20


def fullest_combination(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths and how often each is taken, the longest available one at least once.

    reach[i] has bit s set if pieces of the first i lengths can add up to s. The highest bit
    is the best fill; walking back through the list tells which lengths make it.
    """
    lengths = [int(x) for x in np.flatnonzero(counts)[::-1]]
    first = lengths[0]
    room, taken = capacity - first, {first: 1}
    mask = (1 << (room + 1)) - 1
    reach, used = [1], []
    for length in lengths:
        left = min(int(counts[length]) - (length == first), room // length)
        if left <= 0:
            continue
        bits, step = reach[-1], 1
        copies = left
        while copies > 0:
            step = min(step, copies)
            bits |= (bits << (length * step)) & mask
            copies -= step
            step *= 2
        reach.append(bits)
        used.append((length, left))
        if bits >> room & 1:
            break
    fill = reach[-1].bit_length() - 1
    for (length, left), before in zip(reversed(used), reversed(reach[:-1])):
        copies = next(c for c in range(left + 1) if fill >= c * length and before >> (fill - c * length) & 1)
        if copies:
            taken[length] = taken.get(length, 0) + copies
            fill -= copies * length
    return taken


def plan_sequences(counts: np.ndarray, capacity: int) -> tuple[list[dict[int, int]], list[int]]:
    """Combinations of lengths and how many sequences use each, for counts[length] pieces."""
    counts = counts.copy()
    combinations, repeats = [], []
    while counts.any():
        taken = fullest_combination(counts, capacity)
        times = min(int(counts[length]) // copies for length, copies in taken.items())
        for length, copies in taken.items():
            counts[length] -= times * copies
        combinations.append(taken)
        repeats.append(times)
    return combinations, repeats


def places_by_length(combinations: list[dict[int, int]], repeats: list[int]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, copies a sequence, first offset)."""
    rows: dict[int, list[tuple]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for taken, times in zip(combinations, repeats):
        offset = 0
        for length, copies in taken.items():
            first = ranks.get(length, 0)
            rows.setdefault(length, []).append((first, sequence, copies, offset))
            ranks[length] = first + times * copies
            offset += copies * length
        sequence += times
    return {length: np.array(r, dtype=np.int64) for length, r in rows.items()}


def cut_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of PIECE_SCHEMA: every document's ids and end_id, cut only if longer than capacity.

    All pieces of a longer document but the first have exactly capacity ids. rank numbers the
    pieces of one length within a task. A null text counts as empty and gives one piece.
    """
    config = share_tokenizer(docs.sparkSession, tokenizer)
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task = text_encoder(config.value), TaskContext.get().partitionId()
        ranks = [0] * (capacity + 1)
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    held.append((doc_id, piece, start, length, task, ranks[length], ids[4 * start : 4 * stop]))
                    ranks[length] += 1
                    start = stop
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield pieces_batch(held)
                    held, size = [], 0
        if held:
            yield pieces_batch(held)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECE_SCHEMA)


def pieces_batch(rows: list[tuple]) -> pa.RecordBatch:
    *columns, ids = zip(*rows)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "task", "rank", "ids"]
    return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds)), id_lists(ids)], names=names)


def place_pieces(pieces: DataFrame, capacity: int = 1024, counted: DataFrame | None = None) -> DataFrame:
    """Give each piece its sequence_id and its offset there; other columns stay.

    pieces comes from a written table of cut_documents, so that ranks don't change between
    reads. counted may name that table where pieces adds columns that cost time to compute.
    Pieces of full length are sequences of their own. The driver sees one count per length;
    a piece's rank among all pieces of its length comes from the counts per task.
    """
    spark, counted = pieces.sparkSession, counted or pieces
    by_task = counted.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    ranks_before = by_task.selectExpr(
        "length", "task",
        "coalesce(sum(n) over (partition by length order by task rows between unbounded preceding and 1 preceding), 0) as before",
    )
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in counted.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(places_by_length(*plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequences, offsets = np.empty(len(length), np.int64), np.empty(len(length), np.int32)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            at = np.flatnonzero(lengths == one)
            table = places.value[int(one)]
            first, sequence, copies, offset = table[np.searchsorted(table[:, 0], ranks[at], "right") - 1].T
            sequences[at] = sequence + (ranks[at] - first) // copies
            offsets[at] = offset + (ranks[at] - first) % copies * one
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    others = [c for c in pieces.columns if c not in ("task", "rank")]
    return (
        pieces.join(ranks_before, ["length", "task"])
        .withColumn("place", place("length", F.col("rank") + F.col("before")))
        .select(*others, "place.sequence_id", F.col("place.offset").cast("long").alias("offset"))
    )


def write_pieces(docs: DataFrame, out_dir: str, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Cut all documents, write the pieces to a new folder and return that table."""
    cut_documents(docs, capacity, end_id, tokenizer).write.option("compression", "zstd").parquet(out_dir)
    return docs.sparkSession.read.schema(PIECE_SCHEMA).parquet(out_dir)


def pack_documents(docs: DataFrame, out_dir: str, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their ids and their places in sequences.

    out_dir is a new folder for the table of pieces. An empty table gives an empty result.
    """
    return place_pieces(write_pieces(docs, out_dir, capacity, end_id, tokenizer), capacity)


def run_packing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens and list the pieces."""
    pieces = write_pieces(tables.read_table(spark, data_dir, "documents"), out_dir or new_run_dir(spark, "pieces"))
    return place_pieces(with_crc32(pieces), counted=pieces)
