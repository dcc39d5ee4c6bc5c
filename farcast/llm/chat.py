"""Conversations as token sequences with a loss mask.

A conversation is written out as one text, in which control strings mark the turns, and is
encoded once. The sizes of the tokens add up to offsets, the bytes that each token covers; the
spans of the turns to learn from, sorted like the tokens, find theirs by binary search.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken

from farcast.llm.arrow import in_batches, rows_of
from farcast.llm.encoding import LETTERS, TextEncoder, share_tokenizer, starts_words_at_spaces

# A turn is <turn>role<says>text</turn>. In roles and texts a backslash is doubled and the
# control strings get one after their first character, so they occur only as marks.
TURN, SAYS, END = "<turn>", "<says>", "</turn>"
ESCAPED = re.compile(r"\\|(?<=<)(?=turn>|says>|/turn>)")
MARKS = re.compile(f"({TURN}|{SAYS}|{END})")
PARSED = re.compile(f"{TURN}(.*?){SAYS}(.*?){END}", re.DOTALL)
LEARNED_ROLE = "assistant"
MAX_CHARS = 4_000_000
CHAT_SCHEMA = "conv_id long, part int, text string, ids array<int>, in_loss array<boolean>"
ARROW_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("ids", pa.list_(pa.int32())), ("in_loss", pa.list_(pa.bool_())),
])
SUMMARY = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def escape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class ChatEncoder:
    """Ids of rendered conversations, and the bytes behind ids, for a byte-level vocabulary.

    The control strings are tokens of their own. A token never joins one with its
    surroundings, so turns and tokens share their borders. The vocabulary's special strings
    are ordinary text inside turns.
    """

    def __init__(self, config: str):
        if not starts_words_at_spaces(json.loads(config)):
            raise ValueError("conversations need a byte-level tokenizer that doesn't change texts")
        self.encoder = TextEncoder(config)
        tokenizer = self.encoder.tokenizer
        tokenizer.encode_special_tokens = True
        tokenizer.add_tokens([AddedToken(mark, normalized=False, special=False) for mark in (TURN, SAYS, END)])
        self.marks = {mark: np.uint32(tokenizer.token_to_id(mark)).tobytes() for mark in (TURN, SAYS, END)}
        octets, added = {letter: b for b, letter in enumerate(LETTERS)}, tokenizer.get_added_tokens_decoder()
        self.pieces = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        for token, i in tokenizer.get_vocab().items():
            self.pieces[i] = token.encode("utf-8") if i in added else bytes(map(octets.__getitem__, token))
        self.sizes = np.array(list(map(len, self.pieces)), np.int64)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, with the control strings in it as marks."""
        return np.frombuffer(b"".join(self.marks.get(part) or self.encoder.encode(part) for part in MARKS.split(text)), "<i4")

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where the bytes of each token end in the text."""
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8")


@functools.lru_cache(maxsize=2)
def chat_encoder(config: str) -> ChatEncoder:
    """One encoder per Python worker and tokenizer, so that its words serve many tasks."""
    return ChatEncoder(config)


def render(turns: list[tuple[str, str]], learned_role: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans, in bytes, of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, body = TURN + escape(role) + SAYS, escape(text)
        parts += [opening, body, END]
        start = at + len(opening.encode("utf-8"))
        end = start + len(body.encode("utf-8"))
        if role == learned_role and body:
            spans.append((start, end))
        at = end + len(END)
    return "".join(parts), spans


def loss_mask(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both are sorted, and each token starts where the
    one before it ends."""
    mask = np.zeros(len(ends), bool)
    borders = np.searchsorted(ends, np.array(spans, np.int64).reshape(-1, 2), "right")
    for first, last in borders.tolist():
        mask[first:last] = True
    return mask


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE, tokenizer: str | None = None, max_chars: int = MAX_CHARS) -> DataFrame:
    """Rows of CHAT_SCHEMA from rows of conv_id, turn, role and text.

    Turns are ordered by number, nulls first, then by role and text; repeated rows are turns
    of their own. Null roles and texts count as empty, and rows without conv_id form one
    conversation. A conversation is one row, but for those of more than max_chars characters:
    they go on in further parts, each beginning with a turn, whose ids are together the ids of
    the whole. The tokenizer has to be a byte-level one.
    """
    config = share_tokenizer(turns.sparkSession, tokenizer)

    def conversations(rows: Iterator[tuple]) -> Iterator[tuple[int, int, list]]:
        held, size, part, current = [], 0, 0, None
        for conv_id, role, text in rows:
            if held and (conv_id != current or size > max_chars):
                yield current, part, held
                part = part + 1 if conv_id == current else 0
                held, size = [], 0
            current = conv_id
            held.append((role, text))
            size += len(text)
        if held:
            yield current, part, held

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder(config.value)

        def rows() -> Iterator[tuple]:
            for conv_id, part, held in conversations(rows_of(batches, "conv_id", "role", "text")):
                text, spans = render(held, learned_role)
                ids = encoder.encode(text)
                yield conv_id, part, text, ids, loss_mask(encoder.ends(ids), spans)

        yield from in_batches(rows(), ARROW_SCHEMA, lambda row: len(row[2]), 1 << 20)

    named = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(encode, CHAT_SCHEMA)


def formatted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of CHAT_SCHEMA with the two lists as numpy arrays."""
    for batch in batches:
        lists = ((x.values.to_numpy(zero_copy_only=False) for x in batch.column(c)) for c in ("ids", "in_loss"))
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "text")), *lists)


def summarize_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What formatted conversations say when read back: turns from the text, and what is
    learned from the tokens under the mask. Digests are of role, text and a line end after
    each, and of the learned text; both unescaped."""
    config = share_tokenizer(formatted.sparkSession, tokenizer)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = chat_encoder(config.value)

        def rows() -> Iterator[tuple]:
            current = state = None
            for conv_id, part, text, ids, in_loss in formatted_rows(batches):
                if state is None or conv_id != current or part == 0:
                    if state:
                        yield current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in PARSED.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8"))
                learned = unescape(decoder.decode(ids[in_loss]))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8"))
                state[4] += len(text)
            if state:
                yield current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        yield from in_batches(rows(), SUMMARY)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(summarize, schema)
