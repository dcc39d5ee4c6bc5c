"""Token operators against the tokenizer libraries and brute force, on made-up odd texts."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
import sentencepiece

from farcast.llm import packing, pieces, token_counts, token_files
from farcast.llm.encoding import TextEncoder, default_tokenizer

ODD_TEXTS = [
    None, "", " ", "a", " a", "a  b", "  a \n b\n\n c  ", "x\t y 　 z  ", "don't we'll 'rex", "<|endoftext|> hi",
    "\x1c a \x1cb", "word. Other\nline... ok?!", "é ﬁ 😀 日本語 ª", "1 22 333,4", "a" * 3000, "long words " * 900,
]


@pytest.fixture(scope="module")
def config():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture()
def docs(spark):
    """Odd texts, a repeated row, a missing id and a column named like a result."""
    rows = [(i, text, i) for i, text in enumerate(ODD_TEXTS)] + [(3, "a", 3), (None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_by_words_equals_whole_texts(config):
    encoder = TextEncoder(config)
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(encoder, text), text


def test_counts_of_all_prefixes(config):
    counter = token_counts.PrefixCounter(config)
    for text in ODD_TEXTS:
        text = (text or "")[:120]
        expected = [len(whole(counter.encoder, text[:i])) for i in range(len(text) + 1)]
        assert counter.counts(text).tolist() == expected, text


def test_many_lines_without_spaces(config):
    """Made-up word lists and tables of numbers, far more lines than Python's stack has room for."""
    encoder, counter = TextEncoder(config), token_counts.PrefixCounter(config)
    lines = [f"{i},{i * i % 97}" if i % 3 else "word" * (i % 4 + 1) + "." for i in range(5000)]
    for text in ("\n".join(lines), "\n\n".join(lines[:9]) + "\n" + "\n".join(lines) + "\n"):
        expected = whole(encoder, text)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
        counts = counter.counts(text)
        assert len(counts) == len(text) + 1 and counts[-1] == len(expected)
        assert all(counts[i] == len(whole(encoder, text[:i])) for i in range(0, len(text), 997))
        assert max(map(len, encoder.words)) < 100 and max(map(len, counter.words)) < 100


def test_counts_of_prefixes_of_mixed_characters(config):
    """Made-up texts of characters that change how a cut text is split."""
    counter, chance = token_counts.PrefixCounter(config), random.Random(1)
    parts = ["'", "'ll", "'re", "r", "e", "l", "1", "22", "é", "日本", "。", "😀", "\n", "\r\n", "\t", "\x1c", "\x85", "　", "!", "<|", "<|endoftext|>", "²", " ", "  "]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randrange(1, 12)))
        expected = [len(whole(counter.encoder, text[:i])) for i in range(len(text) + 1)]
        assert counter.counts(text).tolist() == expected, text


@pytest.mark.parametrize("characters", ["日本語中文的是不了。，", "ABCabcxyz0123456789+/", "0123456789"])
def test_long_texts_without_spaces_are_counted_in_one_pass(config, characters, monkeypatch):
    counter = token_counts.PrefixCounter(config)
    text = "".join(random.Random(2).choices(characters, k=3000))
    expected = [len(whole(counter.encoder, text[:i])) for i in range(0, 3001, 100)]
    encoded = []
    encode = counter.encoder.encode_whole
    monkeypatch.setattr(counter.encoder, "encode_whole", lambda t: encoded.append(len(t)) or encode(t))
    assert counter.counts(text)[::100].tolist() == expected and sum(encoded) <= len(text)


def test_token_counts_and_budgets(spark, docs, config):
    encoder = TextEncoder(config)
    rows = token_counts.count_tokens(docs, budget=5).collect()
    assert len(rows) == docs.count()
    for r, text in zip(sorted((r for r in rows if r["doc_id"] is not None), key=lambda r: r["doc_id"]), [*ODD_TEXTS[:4], "a", *ODD_TEXTS[4:]]):
        assert r["n_tokens"] == len(whole(encoder, text)) and r["n_bytes"] == len((text or "").encode())
        assert len(whole(encoder, (text or "")[: r["fitting_chars"]])) <= 5
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, scratch, config, encoding):
    encoder, at = TextEncoder(config), 0
    token_files.write_token_files(token_files.encode_documents(docs.where("doc_id is not null")), f"{scratch}/ids", encoding)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted([*range(len(ODD_TEXTS)), 3])
    for r in rows:
        assert r["ids"] == whole(encoder, ODD_TEXTS[r["doc_id"]]) + [0] and r["start"] == at and r["n_tokens"] == len(r["ids"])
        at += len(r["ids"])
    sums = token_files.with_crc32(token_files.read_token_files(spark, f"{scratch}/ids")).collect()
    assert {r["ids_crc32"] for r in sums if r["doc_id"] == 0} == {zlib.crc32(b"\0\0\0\0")}


def test_packing_is_whole_and_gapless(spark, docs, scratch, config):
    encoder = TextEncoder(config)
    rows = packing.pack_documents(docs, f"{scratch}/pieces", capacity=64).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc_id, text in enumerate(ODD_TEXTS):
        if doc_id != 3:
            ids = [i for r in sorted(by_document[doc_id], key=lambda r: r["piece"]) for i in r["ids"]]
            assert ids == whole(encoder, text) + [2]
    for placed in by_sequence.values():
        placed.sort(key=lambda r: r["offset"])
        ends = list(itertools.accumulate(r["length"] for r in placed))
        assert [r["offset"] for r in placed] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(docs.limit(0), f"{scratch}/none").count() == 0


def test_fullest_combination_matches_brute_force():
    chance = random.Random(5)
    for _ in range(200):
        counts = np.zeros(21, np.int64)
        for _ in range(chance.randrange(1, 7)):
            counts[chance.randrange(1, 21)] += chance.randrange(1, 3)
        taken = packing.fullest_combination(counts, 20)
        items = [length for length, n in enumerate(counts) for _ in range(n)]
        longest = max(items)
        items.remove(longest)
        sums = {sum(c) for n in range(len(items) + 1) for c in itertools.combinations(items, n)}
        assert sum(k * v for k, v in taken.items()) == longest + max(s for s in sums if s <= 20 - longest)
        assert taken[longest] >= 1 and all(v <= counts[k] for k, v in taken.items())


def test_pieces_have_the_best_sum_of_scores():
    """Against all ways to cut short texts into pieces of the vocabulary."""
    with open(pieces.default_model(), "rb") as file:
        model = file.read()
    encoder, library = pieces.PieceEncoder(pieces.PieceVocabulary(model)), sentencepiece.SentencePieceProcessor(model_proto=model)

    def sums_of(text, end):
        if end == 0:
            return [0.0]
        found = []
        for start in range(end):
            number = library.piece_to_id(text[start:end])
            if number != library.unk_id():
                found += [library.get_score(number) + s for s in sums_of(text, start)]
        return found

    for text in ["the quick", "hethion", "a", " b", "naïve café", "a1b2 c3"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert sum(library.get_score(i) for i in ids) == max(sums_of(f"▁{text}".replace(" ", "▁"), len(text) + 1)), text
        assert library.decode(ids) == text


def test_pieces_decode_to_the_text(spark, docs):
    vocabulary = pieces.share_model(spark)
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary).where("doc_id is not null").collect()
    assert all(r["text"] == (ODD_TEXTS[r["doc_id"]] or "") for r in decoded)
