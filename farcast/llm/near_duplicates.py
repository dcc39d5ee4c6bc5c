"""Near-duplicate documents by SimHash, found with an index of positional bytes.

A fingerprint has eight bytes, and two fingerprints that differ in at most d bits agree in at
least 8 - d of them. An inverted index lists the fingerprints with the same bytes at the same
positions. Pairs within a list are tallied by their equal bytes; those that reach the guaranteed
number are verified bit by bit. Copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcast import tables
from farcast.operators.graph import connected_components

SEED = 42
CHUNK = 1 << 16
LONG_LIST = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text, as a signed number.

    Bit i is set if more than half of the shingles' hashes have it. Words are separated by
    ASCII white space and lower-cased for A-Z only; fewer words than a shingle make one
    shingle, and no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = np.array(hashes[at : at + CHUNK], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint, one row per input row; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text or b"", shingle) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def position_masks(max_bits: int) -> list[int]:
    """Byte positions of the index, as masks: any 8 - max_bits positions hold all of one of them.

    The bytes stand in four blocks of two; max_bits differing ones leave the rest untouched.
    """
    masks = [sum(0xFFFF << 16 * block for block in kept) for kept in combinations(range(4), 4 - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def equal_bytes(one: str, other: str) -> Column:
    """The tally of positions at which two fingerprints have the same byte."""
    differing = F.col(one).bitwiseXOR(F.col(other))
    return sum(F.when(F.shiftrightunsigned(differing, 8 * p).bitwiseAND(F.lit(0xFF)) == 0, 1).otherwise(0) for p in range(8))


def around_neighbours(crowded: DataFrame) -> DataFrame:
    """Pairs that connect all fingerprints at most two bits apart, without comparing them all.

    Two are that near exactly if flipping at most one bit of each gives the same neighbour. A
    neighbour has at most 65 fingerprints around it. They are paired with the neighbour itself
    if it is one of them, at one bit, or else with the smallest, at two.
    """
    flips = F.array(*[F.lit(b).cast("long") for b in (0, *(1 << i for i in range(63)), -(1 << 63))])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip"))
    around = around.withColumn("neighbour", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    group = Window.partitionBy("neighbour")
    centre = F.max(F.when(F.col("flip") == 0, F.col("fingerprint"))).over(group)
    other = F.coalesce(centre, F.min("fingerprint").over(group))
    return around.withColumn("other", other).where("fingerprint != other").select("fingerprint", "other")


def near_links(distinct: DataFrame, max_bits: int = 2, long_list: int = LONG_LIST) -> DataFrame:
    """Links that connect all distinct fingerprints at most max_bits (0 to 2) bits apart.

    Each fingerprint is paired with the others of its lists; pairs that reach the guaranteed
    tally of equal bytes are then verified by their differing bits. Lists of more than
    long_list fingerprints would give too many pairs; their members are paired around shared
    neighbours instead, which finds every link among them too.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = F.array(*[F.lit(m).cast("long") for m in position_masks(max_bits)])
    entries = distinct.select("fingerprint", F.explode(masks).alias("mask"))
    entries = entries.select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("matched"))
    members = Window.partitionBy("mask", "matched")
    listed = entries.withColumn("in_list", F.count(F.lit(1)).over(members)).where("in_list > 1")
    following = F.collect_list("fingerprint").over(members.orderBy("fingerprint").rowsBetween(1, long_list))
    short = listed.where(F.col("in_list") <= long_list).withColumn("following", following)
    short = short.select("fingerprint", F.explode("following").alias("other"))
    crowded = listed.where(F.col("in_list") > long_list).select("fingerprint").distinct()
    pairs = short.where(equal_bytes("fingerprint", "other") >= 8 - max_bits).unionByName(around_neighbours(crowded))
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    return pairs.where(F.bit_count(differing) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, one row per input row.

    component_id is the smallest id of the documents reachable over links between
    fingerprints; it is null where none of them has an id.
    """
    hashed = fingerprints(docs, shingle).checkpoint()
    classes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(classes.select("fingerprint"), max_bits))
    labelled = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(of_class, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; all columns stay.

    Rows equal in id and text count as one document. Rows without an id can't be told apart
    by one and all stay.
    """
    others = near_duplicates(docs, shingle, max_bits).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id"))
    number = "copy_number"
    while number in docs.columns:
        number += "_"
    named = kept.withColumn(number, copy).where(F.col(number) == 1).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word-shingle fingerprints differ in two bits or fewer."""
    return near_duplicates(tables.read_table(spark, data_dir, "documents"))
