"""Encoding texts into pieces of a SentencePiece vocabulary by their scores, and decoding.

Among all ways to cut a text into pieces, the encoder takes the one with the highest sum of
scores: a Viterbi search whose candidates come from a double-array trie of the pieces. A
character without a piece is written as the byte pieces of its UTF-8 form. Decoding turns the
white-space marker back into spaces and byte pieces into characters.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farcast import tables
from farcast.llm.arrow import id_lists
from farcast.llm.encoding import MAX_KEPT_CHARS, WordTable
from farcast.llm.token_files import with_crc32

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 200_000
BATCH_BYTES = 16 << 20


def default_model() -> str:
    """Path of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTrie:
    """Double-array trie: the child of state s for character code c is t = base[s] + c, if
    check[t] is s. value[t] is the id of the piece that ends there, or -1."""

    def __init__(self, pieces: dict[str, int]):
        self.codes = {c: i for i, (c, _) in enumerate(Counter("".join(pieces)).most_common(), 1)}
        tree: dict = {}
        for piece, number in pieces.items():
            node = tree
            for c in piece:
                node = node.setdefault(self.codes[c], {})
            node[0] = number
        self.base, self.check, self.value = [0], [0], [-1]
        free, queue = 1, [(0, tree)]
        for state, node in queue:
            codes = sorted(k for k in node if k)
            if not codes:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = max(free - codes[0], 0)
            while any(base + c < len(self.check) and self.check[base + c] >= 0 for c in codes):
                base += 1
            missing = base + codes[-1] + 1 - len(self.check)
            if missing > 0:
                self.base += [0] * missing
                self.check += [-1] * missing
                self.value += [-1] * missing
            self.base[state] = base
            for c in codes:
                self.check[base + c] = state
                self.value[base + c] = node[c].get(0, -1)
                queue.append((base + c, node[c]))


class PieceVocabulary:
    """A serialized model as plain data: made once, then sent to all executors.

    The model's normaliser must leave texts as they are, but for the marker in place of spaces
    and before the text.
    """

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        if model.normalize("ﬁ  a ") != f"{MARKER}ﬁ{MARKER}{MARKER}a{MARKER}":
            raise ValueError("only vocabularies that keep texts as they are can be used")
        numbers = range(model.vocab_size())
        plain = {
            model.id_to_piece(i): i for i in numbers
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.scores = [model.get_score(i) for i in numbers]
        self.unknown_score = min((self.scores[i] for i in plain.values()), default=0.0) - UNKNOWN_PENALTY
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.trie = PieceTrie(plain)
        self.splits = not any(MARKER in piece.lstrip(MARKER) for piece in plain)
        self.texts = [b""] * len(numbers)
        for piece, i in plain.items():
            self.texts[i] = piece.replace(MARKER, " ").encode("utf-8")
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.texts[self.unknown] = b" \xe2\x81\x87 "


class PieceEncoder:
    """Piece ids of whole texts, and texts of piece ids."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.scores, self.unknown_score = vocabulary.scores, vocabulary.unknown_score
        self.bytes, self.unknown = vocabulary.bytes, vocabulary.unknown
        self.trie, self.splits = vocabulary.trie, vocabulary.splits
        self.texts = pa.array(vocabulary.texts, pa.large_binary())
        self.words = WordTable(lambda word: self.search(MARKER + word), MAX_WORDS, MAX_KEPT_CHARS)

    def search(self, word: str) -> bytes:
        """Ids of the best cut of a text in which markers stand for spaces."""
        trie, scores = self.trie, self.scores
        base, check, value = trie.base, trie.check, trie.value
        codes = [trie.codes.get(c, 0) for c in word]
        n = len(word)
        best, back = [0.0] + [float("-inf")] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            here, state, single = best[start], 0, False
            for end in range(start, n):
                child = base[state] + codes[end]
                if not codes[end] or child >= len(check) or check[child] != state:
                    break
                state = child
                number = value[state]
                if number >= 0:
                    single |= end == start
                    if here + scores[number] > best[end + 1]:
                        best[end + 1], back[end + 1] = here + scores[number], (start, number)
            if not single and here + self.unknown_score > best[start + 1]:
                best[start + 1], back[start + 1] = here + self.unknown_score, (start, -1)
        ids, end = [], n
        while end:
            start, number = back[end]
            if number >= 0:
                ids.append(number)
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(word[start].encode("utf-8"))]
            else:
                ids.append(self.unknown)
            end = start
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; none for a null or an empty text.

        No piece reaches from a word into the marker of the next, so words are searched one
        by one, each distinct word once.
        """
        if not text:
            return b""
        self.words.trim()
        words = text.replace(MARKER, " ").split(" ")
        if not self.splits:
            return self.search(MARKER + MARKER.join(words))
        if "" in words:
            joined, spaces = [], ""
            for word in words:
                if word:
                    joined.append(spaces + word)
                    spaces = ""
                else:
                    spaces += MARKER
            words = joined + [spaces[1:]] * bool(spaces)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each row of ids, without the space that the encoder puts before a text.

        Taken one after another from the pieces' texts, those of all rows lie side by side in
        one buffer. Null ids give an empty text.
        """
        pieces = self.texts.take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, 8 * pieces.offset)
        data, last = pieces.buffers()[2], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at = [int(ends[0]), *ends[last].tolist()]
        return [str(data[a:b] if b > a else b"", "utf-8", "replace").removeprefix(" ") for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=2)
def piece_encoder(vocabulary: PieceVocabulary) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def share_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for all executors; its size doesn't depend on the data."""
    with open(path or default_model(), "rb") as file:
        return spark.sparkContext.broadcast(PieceVocabulary(file.read()))


def encode_pieces(docs: DataFrame, vocabulary: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids, one row per input row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary.value)
        for batch in batches:
            held, first, size = [], 0, 0
            for at, text in enumerate(batch.column(1)):
                held.append(encoder.encode(text.as_py()))
                size += len(held[-1])
                if size >= BATCH_BYTES or at + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(held)), id_lists(held)], names=["doc_id", "ids"])
                    held, first, size = [], at + 1, 0

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """doc_id, ids and text for rows of doc_id and ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary.value)
        for batch in batches:
            texts = pa.array(encoder.decode(batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and list the ids' checksum and the text's digest.

    The digest is that of the document's own text unless it contains the marker character,
    which comes back as a space.
    """
    vocabulary = share_model(spark)
    decoded = decode_pieces(encode_pieces(tables.read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return with_crc32(decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"), "ids"))
