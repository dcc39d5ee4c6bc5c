"""Benchmark passages in documents, against a plain search; all texts are made up."""

from __future__ import annotations

import random
import re

from farcast.llm import contamination

WORDS = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORDS.findall(lowered)


def plain_search(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item_words = words_of(item)
        n = min(window, len(item_words))
        strings = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in strings:
                hit.update(range(at, at + n))
                found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found)


def made_up_rows(seed: int) -> tuple[list, list]:
    chance = random.Random(seed)
    vocabulary = ["a", "of", "the", "der", "Übung", "naïve", "x1", "internationalisation", "internationalization", "日本語", "Z"]

    def text(n: int) -> str:
        return "".join(chance.choice(vocabulary) + chance.choice([" ", ", ", "\n", "_", "-- "]) for _ in range(n))

    items = [(i, text(chance.choice([1, 2, 3, 5, 9, 10, 11, 40]))) for i in range(12)]
    items += [(12, None), (13, " ,"), (None, text(12)), (3, text(15)), (14, "a " * 30), (15, items[7][1])]
    docs = [(i, text(chance.randrange(0, 60)) + (chance.choice(items)[1] or "").replace("a", "A")) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "..."), (63, "a " * 5000), (1, docs[1][1]), (1, docs[1][1]), (None, items[5][1]), (None, None)]
    return docs, items


def compare(spark, docs: list, items: list, window: int, **sizes) -> None:
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    found = contamination.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), window, **sizes).collect()
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["item_ids"]))) for r in found]
    plain = []
    for doc_id, text in docs:
        n_words, n_hit, ids = plain_search(text, items, window)
        plain.append((doc_id, n_words, n_hit, tuple(ids)))
    assert sorted(rows, key=str) == sorted(plain, key=str)
    for row in found:
        covered = {w for s in row["spans"] for w in range(s["first"], s["last"] + 1)}
        assert len(covered) == row["n_hit"]


def test_passages_match_a_plain_search(spark):
    for seed in range(3):
        docs, items = made_up_rows(seed)
        compare(spark, docs, items, 10)
        compare(spark, docs, [i for i in items if len(words_of(i[1])) >= 10 or not i[1]], 10)


def test_items_in_many_blocks_give_the_same_result(spark):
    docs, items = made_up_rows(5)
    compare(spark, docs, items, 4, block_bytes=600)


def test_empty_tables(spark):
    docs, items = made_up_rows(6)
    compare(spark, docs[:5], [], 10)
    compare(spark, docs[:5], [(1, None)], 10)
    compare(spark, [], items, 10)
