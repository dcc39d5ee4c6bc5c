"""Quality rules: plain limits first, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.boosting import Trees, fit_trees

WINDOW = 5
MAX_LABELLED = 20_000
SPACES = np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Statistics the trees see, and whether the score may only rise (1) or fall (-1) with them:
# more symbols, repeated lines or repeated passages never make a document better.
FEATURES = {
    "words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "upper_case": 0, "digits": 0, "exclamation_marks": 0, "line_length": 0, "distinct_words": 0,
}


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Number of words that lie in a window of `size` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((found[w] > 1 for w in windows), bool, len(windows)))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the features named in FEATURES, of a UTF-8 text."""
    words = text.split()
    n = len(words)
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars = int(of_byte.sum() - of_byte[0x80:0xC0].sum() - of_byte[SPACES].sum())
    symbols = int(of_byte[SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    a_word, a_char = max(n, 1), max(word_chars, 1)
    features = [
        n, word_chars / a_word, symbols / a_word, duplicates / max(len(lines), 1), repeats / a_word,
        of_byte[0x41:0x5B].sum() / a_char, of_byte[0x30:0x3A].sum() / a_char, of_byte[0x21] / a_word,
        n / max(len(lines), 1), len(set(words)) / a_word,
    ]
    return [n, word_chars, symbols, duplicates, repeats], features


def fails_rules(n_words: int, n_repeat_words: int) -> bool:
    """Fewer than ten words, or over a fifth of the words in repeated passages."""
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees:
    """Trees that tell good documents (quality 1) from bad ones.

    Trained on at most max_labelled labelled documents, those with the smallest hashes of
    their ids. Labels without a document, a quality or an id are left out; with none left the
    trees keep every document.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [statistics(text or b"")[1] for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=["quality", "features"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("int"), "text").mapInArrow(measure, "quality int, features array<double>").collect()
    )
    x = np.array([r["features"] for r in rows], float).reshape(len(rows), len(FEATURES))
    y = np.array([r["quality"] for r in rows], float)
    order = np.lexsort((*x.T, y))
    return fit_trees(x[order], y[order], tuple(FEATURES.values()))


def judge(texts: list[bytes | None], trees: Trees) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Counts, whether the rules fail, and whether to keep, for each text (null: no words)."""
    measured = [statistics(text or b"") for text in texts]
    counts = [c for c, _ in measured]
    failed = np.array([fails_rules(c[0], c[4]) for c in counts], bool)
    features = np.array([f for _, f in measured], float).reshape(len(texts), len(FEATURES))
    return counts, failed, ~failed & (trees.margin(features) >= 0)


def score_quality(docs: DataFrame, trees: Broadcast) -> DataFrame:
    """doc_id, the counts, base_failed and kept, one row per input row."""
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = judge(batch.column(1).cast(pa.binary()).to_pylist(), trees.value)
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(failed), pa.array(kept)], names=["doc_id", *COUNTS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, trees: Broadcast) -> DataFrame:
    """The documents worth keeping, with all their columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at).cast(pa.binary()).to_pylist(), trees.value)[2]))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the rules and by trees fitted to the labels table."""
    docs = tables.read_table(spark, data_dir, "documents")
    trees = fit_quality(docs, tables.read_table(spark, data_dir, "labels"))
    return score_quality(docs, spark.sparkContext.broadcast(trees))
