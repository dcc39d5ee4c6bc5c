"""Passages of benchmark items inside documents, by Wu-Manber multi-pattern search over words.

Every run of `window` consecutive words of an item is a test string; an item with fewer words
is one test string. Strings of equal length are searched for together. A shift table tells from
the two words at a position how far the search may jump without missing a string: nearly the
whole length where no string holds that pair. Where the pair ends a string, the bucket of its
suffix says whether a string with that ending can stand here, and comparing the words decides.

A batch of texts is searched with one cursor per stretch of text, all moved at once with numpy.
Items are taken in blocks of bounded size, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.arrow import to_batch

FOUND_SCHEMA = "doc_id long, digest string, n_words long, spans array<struct<first:long,last:long>>, item_ids array<string>"
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
FOUND = pa.schema([("doc_id", pa.int64()), ("digest", pa.string()), ("n_words", pa.int64()), ("spans", SPANS), ("item_ids", pa.list_(pa.string()))])
BATCH_BYTES = 4 << 20
STRETCH = 64
PAD = bytes(8)
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_bytes() -> np.ndarray:
    """What each byte of a UTF-8 text becomes: letters in lower case, digits and bytes of
    non-ASCII characters themselves, 0 for all that separates words."""
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = word_bytes()


class WordStream:
    """The words of several texts in one string, each word followed by a zero byte.

    Word i ends before ends[i]; firsts[t] is the number of words before text t.
    """

    def __init__(self, texts: list[bytes]):
        data = WORD_BYTES[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
        in_word = data != 0
        closes = np.zeros(len(data), bool)
        closes[1:] = in_word[:-1] & ~in_word[1:]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.firsts = np.concatenate([[0], np.searchsorted(np.flatnonzero(closes), text_ends)])
        self.text = PAD + data[in_word | closes].tobytes() + PAD
        self.ends = np.flatnonzero(np.frombuffer(self.text, np.uint8)[8:-8] == 0) + 8
        self.eights = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))

    def starts(self, words: np.ndarray) -> np.ndarray:
        return np.where(words > 0, self.ends[words - 1] + 1, 8)

    def hashes(self, words: np.ndarray) -> np.ndarray:
        """A number for each word from its first and last eight bytes."""
        starts, ends = self.starts(words), self.ends[words]
        spare = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
        head, tail = self.eights[starts] << spare, self.eights[ends - 8] >> spare
        mixed = (head ^ (tail * FACTORS[0])) * FACTORS[1]
        return mixed ^ (mixed >> np.uint64(29))

    def endings(self, words: np.ndarray, length: int) -> np.ndarray:
        """A number for the last words, two at most, of the strings that end with each word."""
        found = self.hashes(words) * FACTORS[2]
        if length > 1:
            found += self.hashes(words - 1) * FACTORS[3]
        return found ^ (found >> np.uint64(31))

    def buckets(self, words: np.ndarray, endings: np.ndarray, length: int) -> np.ndarray:
        """Bucket numbers: the ending, and within it a number for the whole string."""
        whole = np.zeros(len(words), np.uint64)
        for back in range(length):
            whole = (whole ^ self.hashes(words - back)) * FACTORS[4]
            whole ^= whole >> np.uint64(32)
        return (endings & np.uint64(0xFFFFFFFF00000000)) | (whole & np.uint64(0xFFFFFFFF))

    def string(self, first: int, last: int) -> bytes:
        return self.text[(self.ends[first - 1] + 1 if first else 8) : self.ends[last]]


class Strings:
    """Test strings of one length: a shift table, suffix buckets, and the strings themselves."""

    def __init__(self, stream: WordStream, item_ids: list[str | None], items: list[int], length: int):
        self.length, self.pair = length, min(2, length)
        self.strings: dict[bytes, list] = {}
        counts = np.diff(stream.firsts)[items]
        places = np.concatenate([np.arange(n) for n in counts])
        words = np.repeat(stream.firsts[items], counts) + places
        inside, complete = places >= self.pair - 1, places >= length - 1
        endings = stream.endings(words[inside], length)
        bits = min(22, max(10, len(endings).bit_length() + 3))
        self.drop = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, length - self.pair + 1, np.uint8 if length < 256 else np.int64)
        np.minimum.at(self.shifts, endings >> self.drop, np.maximum(length - 1 - places[inside], 0))
        self.keys = np.unique(stream.buckets(words[complete], endings[complete[inside]], length))
        for last, item in zip(words[complete].tolist(), np.repeat(items, counts)[complete].tolist()):
            having = self.strings.setdefault(stream.string(last - length + 1, last), [])
            if item_ids[item] not in having[-1:]:
                having.append(item_ids[item])

    def search(self, stream: WordStream) -> Iterator[tuple[int, list]]:
        """The last word of each occurrence and the items that have the string."""
        at, limits = self.stretches(stream)
        possible = []
        while len(at):
            endings = stream.endings(at, self.length)
            shifts = self.shifts[endings >> self.drop]
            ends = shifts == 0
            if ends.any():
                keys = stream.buckets(at[ends], endings[ends], self.length)
                near = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                possible.append(at[ends][self.keys[near] == keys])
            at = at + np.maximum(shifts, 1)
            going = at < limits
            at, limits = at[going], limits[going]
        for last in np.concatenate(possible).tolist() if possible else []:
            items = self.strings.get(stream.string(last - self.length + 1, last))
            if items is not None:
                yield last, items

    def stretches(self, stream: WordStream) -> tuple[np.ndarray, np.ndarray]:
        """First and limiting position of each cursor; none reaches into another text."""
        first, last = stream.firsts[:-1] + self.length - 1, stream.firsts[1:]
        counts = np.maximum(-((first - last) // STRETCH), 0)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(first, counts) + number * STRETCH
        return at, np.minimum(at + STRETCH, np.repeat(last, counts))


def search_tables(items: list[tuple[str | None, bytes]], window: int) -> list[Strings]:
    """Search tables for the (item_id, text) of one block, one for each length of strings."""
    stream = WordStream([text for _, text in items])
    by_length: dict[int, list[int]] = {}
    for item, n in enumerate(np.diff(stream.firsts).tolist()):
        if n:
            by_length.setdefault(min(n, window), []).append(item)
    return [Strings(stream, [i for i, _ in items], chosen, length) for length, chosen in sorted(by_length.items())]


def search_texts(texts: list[bytes], tables: list[Strings]) -> list[tuple[int, list, list]]:
    """For each text its number of words, the spans of words hit, and the items found."""
    stream = WordStream(texts)
    change, items = np.zeros(len(stream.ends) + 1, np.int64), {}
    for strings in tables:
        for last, found in strings.search(stream):
            change[last - strings.length + 1] += 1
            change[last + 1] -= 1
            items.setdefault(int(np.searchsorted(stream.firsts, last, "right")) - 1, {})[id(found)] = found
    hit, result = np.cumsum(change) > 0, []
    for text, (first, end) in enumerate(zip(stream.firsts.tolist(), stream.firsts[1:].tolist())):
        if text not in items:
            result.append((end - first, [], []))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[first:end], [False]]).astype(np.int8))).tolist()
        spans = [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]
        listed = dict.fromkeys(i for found in items[text].values() for i in found if i is not None)
        result.append((end - first, spans, list(listed)))
    return result


def item_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about block_bytes; longer items are cut into overlapping parts."""
    held, size = [], 0
    for item_id, text in items.toLocalIterator():
        words = WordStream([(text or "").encode("utf-8")])
        step = max(block_bytes // 16, window)
        for first in range(0, max(len(words.ends) - window + 1, 1) if len(words.ends) else 0, step):
            part = words.string(first, min(first + step + window - 1, len(words.ends)) - 1)
            held.append((item_id, part))
            size += len(part)
            if size >= block_bytes:
                yield held
                held, size = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 2 << 20,
                  doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, n_words, n_hit, spans and item_ids, one row per document.

    spans holds the first and last number of words inside occurrences, counted from 0; spans
    from different blocks of items may overlap, but n_hit counts every word once. item_ids
    lists the items found, as strings, each once; items without an id mark words but aren't
    listed. Null and empty texts have no words. Rows that repeat a document all stay. A text
    takes about ten times its size in memory.
    """
    spark = docs.sparkSession
    blocks = list(shared_blocks(spark, items.select(F.col(item_id).cast("string"), item_text), window, block_bytes))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("text"))
    texts = texts.withColumn("digest", F.sha2("text", 256) if len(blocks) > 1 else F.lit(None).cast("string"))
    found = reduce(DataFrame.unionByName, [texts.mapInArrow(search_batches(block), FOUND_SCHEMA) for block in blocks])
    if len(blocks) > 1:
        found = found.groupBy("doc_id", "digest").agg(
            F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"), F.count(F.lit(1)).alias("rows"),
        ).withColumn("copy", F.explode(F.expr(f"sequence(1, rows div {len(blocks)})")))
    count = """aggregate(spans, named_struct('n', 0L, 'next', 0L), (done, s) -> named_struct(
        'n', done.n + greatest(s.last + 1 - greatest(s.first, done.next), 0L), 'next', greatest(done.next, s.last + 1)), done -> done.n)"""
    return found.select("doc_id", "n_words", F.expr(count).alias("n_hit"), "spans", "item_ids")


def shared_blocks(spark: SparkSession, items: DataFrame, window: int, block_bytes: int) -> Iterator:
    """Broadcast search tables, one for each block of items; a single empty one without items."""
    none = True
    for block in item_blocks(items, window, block_bytes):
        none = False
        yield spark.sparkContext.broadcast(search_tables(block, window))
    if none:
        yield spark.sparkContext.broadcast([])


def search_batches(block):
    """A function for mapInArrow that searches doc_id, text and digest with a shared block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, digests = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            held, first, size = [], 0, 0
            for at, text in enumerate(batch.column(1).cast(pa.binary())):
                held.append(text.as_py() or b"")
                size += len(held[-1])
                if size >= BATCH_BYTES or at + 1 == batch.num_rows:
                    found = search_texts(held, block.value)
                    yield to_batch([(*ids, *row) for ids, row in zip(zip(doc_ids[first:], digests[first:]), found)], FOUND)
                    held, first, size = [], at + 1, 0

    return search


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every document that holds ten consecutive words, or the whole, of a benchmark item."""
    found = find_passages(tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
