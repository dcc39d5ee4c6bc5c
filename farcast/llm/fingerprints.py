"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases whose borders depend only on the few characters around them.
Phrases get names from their content, and the sequence of names is cut in the same way again,
level by level. Equal passages therefore contain the same phrases at every level, wherever
they stand, except near their ends. A fingerprint samples the names of several levels, so the
share of equal samples tells how much two texts have in common.

Borders come from deterministic coin tossing: each name is replaced by the place and value of
the lowest bit in which it differs from its left neighbour. A few repetitions leave a handful
of values without equal neighbours, whose local maxima are never far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SAMPLED_LEVELS = (2, 3, 4)
SAMPLES = 32
EMPTY = 0xFFFF
BATCH_BYTES = 1 << 20
MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(names: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers in which every input bit reaches every output bit."""
    names = (names ^ (names >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    names = (names ^ (names >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return names ^ (names >> np.uint64(31))


def toss(names: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a name differs from the one before, plus
    the name's own bit there."""
    differing = names ^ before
    place = np.bitwise_count((differing & (~differing + differing.dtype.type(1))) - differing.dtype.type(1)).astype(names.dtype)
    place = np.where(differing == 0, 0, place).astype(names.dtype)
    return (2 * place + ((names >> place) & names.dtype.type(1))).astype(np.uint8)


LETTERS = np.arange(256, dtype=np.uint8)
TOSSED = toss(np.tile(LETTERS, 256), np.repeat(LETTERS, 256))


def toss_small(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """toss for 8-bit values by table; the first of each text has itself as its neighbour."""
    pairs = values.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << np.uint16(8)
    pairs[firsts] = values[firsts] * np.uint16(257)
    return TOSSED[pairs]


def phrase_starts(names: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where phrases begin; firsts holds the place of the first name of each text."""
    if names.dtype == np.uint8:
        values = toss_small(names, firsts)
    else:
        before = np.concatenate([names[:1], names[:-1]])
        before[firsts] = names[firsts]
        values = toss(names, before)
    for _ in range(4):
        values = toss_small(values, firsts)
    after = np.append(values[1:], np.uint8(0))
    after[firsts[1:] - 1] = 0
    peaks = np.zeros(len(names), bool)
    peaks[1:] = (values[1:] > values[:-1]) & (values[1:] >= after[1:])
    peaks[firsts] = True
    return np.flatnonzero(peaks)


def next_level(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases and, per text, where its first phrase is.

    Runs of one name are first replaced by a name for the run and its length, so that
    neighbours always differ.
    """
    runs = np.ones(len(names), bool)
    runs[1:] = names[1:] != names[:-1]
    runs[firsts] = True
    at = np.flatnonzero(runs)
    lengths = np.diff(at, append=len(names))
    wide = names[at].astype(np.uint64)
    wide = np.where(lengths > 1, mixed(wide + mixed(lengths.astype(np.uint64))), wide)
    small = names[at] if names.dtype == np.uint8 and (lengths == 1).all() else wide
    firsts = np.searchsorted(at, firsts)
    starts = phrase_starts(small, firsts)
    position = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    phrases = mixed(np.add.reduceat(mixed(wide) * MULTIPLIERS[position % 64], starts))
    return phrases, np.searchsorted(starts, firsts)


def sampled(texts: list[bytes]) -> np.ndarray:
    """One row of 16-bit samples per text: for each sampled level, the smallest scrambled name
    in each of SAMPLES classes."""
    result = np.full((len(texts), len(SAMPLED_LEVELS) * SAMPLES), EMPTY, ">u2")
    filled = [i for i, text in enumerate(texts) if text]
    if not filled:
        return result
    names = np.frombuffer(b"".join(texts[i] for i in filled), np.uint8)
    firsts = np.cumsum([0, *(len(texts[i]) for i in filled[:-1])])
    for level in range(1, max(SAMPLED_LEVELS) + 1):
        names, firsts = next_level(names, firsts)
        if level not in SAMPLED_LEVELS:
            continue
        drawn = mixed(names + np.uint64(level))
        text = np.repeat(np.arange(len(filled)), np.diff(firsts, append=len(names)))
        least = np.full(len(filled) * SAMPLES, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, text * SAMPLES + (drawn % np.uint64(SAMPLES)).astype(np.int64), drawn)
        samples = np.where(least == np.iinfo(np.uint64).max, EMPTY, (least >> np.uint64(5)) % np.uint64(EMPTY))
        first = SAMPLED_LEVELS.index(level) * SAMPLES
        result[filled, first : first + SAMPLES] = samples.reshape(-1, SAMPLES)
    return result


def fingerprint_texts(texts: list[bytes | None]) -> list[str]:
    """Fingerprints as hex strings of equal length; null and empty texts share one."""
    found, held, size = [], [], 0
    for at, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= BATCH_BYTES or at + 1 == len(texts):
            found += [row.tobytes().hex() for row in sampled(held)]
            held, size = [], 0
    return found


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in columns by the fingerprint column it maps to.

    All other columns stay; a fingerprint takes the place of a column that has its name.
    """
    others = [c for c in rows.columns if c not in columns and c not in columns.values()]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others), *(f"`{c}` string" for c in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(fingerprint_texts(c.cast(pa.binary()).to_pylist()), pa.string()) for c in batch.columns[len(others) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *new], names=[*others, *columns.values()])

    return rows.select(*others, *columns).mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of equal samples among those that either fingerprint has; 1 for two empty texts."""
    width = 4 * len(SAMPLED_LEVELS) * SAMPLES
    a, b = (np.frombuffer("".join(s).encode("ascii"), "S4").reshape(-1, width // 4) for s in (one, other))
    empty = b"%04x" % EMPTY
    either = np.count_nonzero((a != empty) | (b != empty), axis=1)
    equal = np.count_nonzero((a == b) & (a != empty), axis=1)
    return pd.Series(np.where(either, equal / np.maximum(either, 1), 1.0))
