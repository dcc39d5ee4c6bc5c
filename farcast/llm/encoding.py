"""Exact token ids of whole texts, encoding each distinct word once.

A byte-level pre-tokenizer starts a new word at every single space that a non-space
character follows, so the ids of a text are the ids of its space-separated words, one after
another. Words repeat far more than texts do: a bounded table per Python worker saves most
of the work of the tokenizer, and the ids stay those of the whole text.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
import string
import sys
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_WORDS = 600_000
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
MAX_KEPT_CHARS = 1000
LONE_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
STOPS = string.punctuation.replace("'", "")


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text for all executors; its size is that of the vocabulary."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def starts_words_at_spaces(config: dict) -> bool:
    """Whether the ids of a text are those of its words: see the module's description."""
    pre = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and not pre.get("add_prefix_space")
        and pre.get("use_regex", True)
        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in config.get("added_tokens", []))
    )


def space_words(text: str) -> list[str]:
    """Split at each space that a non-space character follows; the first word is marked.

    The space itself is left out. A first word that has none before it gets a leading space
    as its mark: no other word can start with one.
    """
    words = text.split(" ")
    if SPACE_BEFORE_SPACE.search(text):
        joined = words[:1]
        for word in words[1:]:
            if not word or word[0].isspace():
                joined[-1] += " " + word
            else:
                joined.append(word)
        words = joined
    if words[0]:
        words[0] = " " + words[0]
    else:
        del words[0]
    return words


def unmarked(word: str) -> str:
    """The characters of the text that a word of space_words stands for."""
    return word[1:] if word[0] == " " else " " + word


def is_letters(word: str) -> bool:
    """Whether a word is made of letters, which the pre-tokenizer takes as one run together
    with the space before them."""
    return (word[1:] if word[0] == " " else word).isalpha()


def word_parts(word: str) -> tuple[str, ...]:
    """Parts of a word, marked like first words, that are encoded on their own in the whole
    text and in each of its prefixes; none where that isn't sure.

    They are the line ends that have no other white space next to them and what stands
    between those; or, in a word without such line ends, letters and the punctuation after
    them. Parts are never split at line ends again, however many lines a word has.
    """
    if "\n" in word:
        first, *others = LONE_LINE_END.split(word)
        if others:
            return first, *(part for line in others for part in (" \n", " " + line))
    letters = word.rstrip(STOPS)
    if letters and letters != word and is_letters(letters):
        return letters, " " + word[len(letters) :]
    return ()


class WordTable(dict):
    """word -> what a function makes of it, for up to twice `limit` words.

    When full, the table becomes the older half: words that are met again move back. Words of
    more than max_chars characters aren't kept.
    """

    def __init__(self, function, limit: int = MAX_WORDS, max_chars: int = sys.maxsize):
        super().__init__()
        self.function, self.limit, self.max_chars, self.older = function, limit, max_chars, {}

    def __missing__(self, word: str):
        value = self.older.pop(word, None)
        if value is None:
            value = self.function(word)
        if len(word) <= self.max_chars:
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others in ascending order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


LETTERS = "".join(byte_letters())


def in_letters(text: str) -> str:
    """The UTF-8 bytes of a text, each written as its letter."""
    return codecs.charmap_decode(text.encode("utf-8"), "strict", LETTERS)[0]


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.words = WordTable(self.encode_word, max_chars=MAX_KEPT_CHARS) if starts_words_at_spaces(json.loads(config)) else None

    def encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return array("I", ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of one of space_words. Letters alone go to the model directly."""
        if is_letters(word):
            return array("I", [token.id for token in self.tokenize(in_letters(unmarked(word)))]).tobytes()
        if parts := word_parts(word):
            return b"".join(map(self.words.__getitem__, parts))
        return self.encode_whole(unmarked(word))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or an empty text."""
        if not text:
            return b""
        if self.words is None:
            return self.encode_whole(text)
        self.words.trim()
        return b"".join(map(self.words.__getitem__, space_words(text)))


@functools.lru_cache(maxsize=2)
def text_encoder(config: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer, so that its words serve many tasks."""
    return TextEncoder(config)
