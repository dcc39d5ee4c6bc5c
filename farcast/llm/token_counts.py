"""Exact token counts of every prefix of a text.

For byte-pair encodings the last token of a prefix follows from the last tokens of shorter
prefixes: it is the one vocabulary entry ending there that the encoding would keep next to
the token before it. A dynamic program over the prefixes of each word therefore gives the
count at every character in one pass, and the counts of a text follow by adding up its words.
Whether a text meets a budget, and where it has to be cut to meet it, is then looked up
instead of encoding again.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.llm.encoding import (
    MAX_KEPT_CHARS, STOPS, TextEncoder, WordTable, in_letters, is_letters, share_tokenizer, space_words, unmarked, word_parts,
)

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
SPACE_AFTER_SPACE = re.compile(r"\s ")


class PrefixCounter:
    """Token counts of all prefixes of a text, as the tokenizer's own encoding has them."""

    def __init__(self, config: str):
        self.encoder = TextEncoder(config)
        model = json.loads(config)["model"]
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary), default=1)
        self.tokenize = self.encoder.tokenizer.model.tokenize
        added = json.loads(config).get("added_tokens", [])
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents))) if added else None
        self.single_words = [t["content"] for t in added if t["single_word"]]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = WordTable(self.word_counts, max_chars=MAX_KEPT_CHARS)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the encoding of both tokens' text is these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 2_000_000:
                self.pairs.clear()
            known = self.pairs[left, right] = [t.value for t in self.tokenize(left + right)] == [left, right]
        return known

    def run_counts(self, run: str) -> list[int]:
        """Counts of all byte prefixes of one pre-token, written in byte letters."""
        vocabulary, longest = self.vocabulary, self.longest
        last, counts = [""], [0]
        for end in range(1, len(run) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = run[start:end]
                if token in vocabulary and (not start or self.stay_apart(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends at {run[:end]!r}")
        return counts[1:]

    def word_counts(self, word: str) -> bytes:
        """Counts after each character of one of space_words, as 32-bit integers.

        Letters with the space before them, and punctuation after letters, are runs that stay
        whole in each prefix. Other words are split into their runs first.
        """
        text = unmarked(word)
        if is_letters(word) or (word[0] == " " and not word[1:].strip(STOPS)):
            return array("I", self.character_counts(text)).tobytes()
        if parts := word_parts(word):
            counts, before = array("I"), 0
            for part in parts:
                counts.extend(before + n for n in array("I", self.words[part]))
                before = counts[-1]
            return counts.tobytes()
        return array("I", self.mixed_counts(text)).tobytes()

    def mixed_counts(self, text: str) -> list[int]:
        """Counts after each character of a text of any characters.

        The runs of a prefix are those of the text, the last one cut, with three exceptions:
        white space at the end of a prefix is one run, a contraction such as 'll is none before
        its last letter, and an added token is ordinary text before its end. Only there the end
        of the prefix is encoded, from the start of a run that the cut can't change. Added tokens
        that count only between other characters than letters need each prefix encoded.
        """
        if any(word in text for word in self.single_words):
            return [len(self.encoder.encode_whole(text[:end])) // 4 for end in range(1, len(text) + 1)]
        split = self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        counts, total, done = [], 0, 0

        def recount(run: tuple[int, int], end: int) -> int:
            start, tokens_before = run
            return tokens_before + len(self.encoder.encode_whole(text[start:end])) // 4

        for added in [*(self.added.finditer(text) if self.added else ()), None]:
            stop = added.start() if added else len(text)
            before = last = (done, total)
            for _, (start, end) in split(text[done:stop]) if done < stop else ():
                start, end, run = start + done, end + done, (start + done, total)
                counts.extend(total + n for n in self.character_counts(text[start:end]))
                total = counts[-1]
                if text[start].isspace() and text[last[0] : start].isspace():
                    counts[start] = recount(last, start + 1)
                elif text[start] == "'" and end - start == 3:
                    counts[start + 1] = recount(run, start + 2)
                before, last = last, run
            if added:
                counts.extend(recount(before, end) for end in range(stop + 1, added.end()))
                total += 1
                counts.append(total)
                done = added.end()
        return counts

    def character_counts(self, run: str) -> list[int]:
        counts = self.run_counts(in_letters(run))
        if run.isascii():
            return counts
        ends = accumulate(len(c.encode("utf-8")) for c in run)
        return [counts[end - 1] for end in ends]

    def counts(self, text: str | None) -> np.ndarray:
        """Token count of text[:i] at position i, from 0 to the length of the text."""
        if not text:
            return np.zeros(1, np.int64)
        if self.encoder.words is None:
            return np.array([len(self.encoder.encode_whole(text[:i])) // 4 for i in range(len(text) + 1)], np.int64)
        self.words.trim()
        words = space_words(text)
        parts = list(map(self.words.__getitem__, words))
        counts = np.frombuffer(b"".join(parts), "<u4")
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)
        totals = np.cumsum(counts[ends - 1], dtype=np.int64)
        before = np.concatenate([[0], totals[:-1]])
        counts = np.concatenate([[0], counts + np.repeat(before, np.diff(ends, prepend=0))])
        if SPACE_AFTER_SPACE.search(text):
            for at in ends[:-1]:
                if text[at - 1].isspace():
                    self.recount_space(text, int(at), counts)
        return counts

    def recount_space(self, text: str, at: int, counts: np.ndarray) -> None:
        """A prefix that ends within white space takes all of it as one run, so the space
        that opens the word at `at` is counted with the white space before it."""
        start = at
        while start and text[start - 1].isspace():
            start -= 1
        counts[at + 1] = counts[start] + len(self.encoder.encode_whole(text[start : at + 1])) // 4


@functools.lru_cache(maxsize=2)
def prefix_counter(config: str) -> PrefixCounter:
    return PrefixCounter(config)


def fitting_length(counts: np.ndarray, budget: int) -> int:
    """Length of the longest prefix of at most budget tokens."""
    if counts[-1] <= budget:
        return len(counts) - 1
    return int(np.flatnonzero(counts <= budget)[-1])


def count_tokens(docs: DataFrame, budget: int = 1024, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of COUNT_SCHEMA, one per input row, from the counts of all prefixes of the text.

    over_limit tells whether the text has more than budget tokens, fitting_chars how many
    characters of it fit. A null text counts as empty.
    """
    config = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(config.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                counts = counter.counts(text.as_py())
                rows.append((text.as_buffer().size if text.is_valid else 0, int(counts[-1]), bool(counts[-1] > budget), fitting_length(counts, budget)))
            n_bytes, n_tokens, over, fitting = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(over, pa.bool_()), pa.array(fitting, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(count, COUNT_SCHEMA)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a sequence of 1024 tokens."""
    return count_tokens(tables.read_table(spark, data_dir, "documents"))
