"""Spelling variants against a comparison of all pairs of words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from farcast.llm.spelling import spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list, min_length: int = 7, min_count: int = 2, factor: int = 10) -> list[tuple]:
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lowered))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_letter_apart(v, w)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= factor * words[word]:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return [(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()]


def found_rows(spark, texts: list, **options) -> list[tuple]:
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    return [tuple(r) for r in spelling_variants(frame, **options).collect()]


def made_up_texts(seed: int) -> list:
    chance = random.Random(seed)
    words = ["aaaaaaa", "aaaaaaaa", "aabaaaaa", "bananas", "bannanas", "Übungen", "ÜBUNGEN", "übungen", "x" * 3000, "x" * 2999, "×÷×÷×÷×"]
    for _ in range(40):
        word = "".join(chance.choice("abé") for _ in range(chance.randrange(6, 10)))
        words += [word, word[1:] + "a", word + chance.choice("ab"), word[:3] + word[4:]]
    texts = []
    for word in words:
        texts += [word + chance.choice([" ", "1", "日", "\n"])] * chance.choice([1, 2, 3, 25, 400 if len(word) < 50 else 2])
    return ["".join(texts[i::17]) for i in range(17)] + [None, "", "short 12345678"]


def test_variants_match_all_pairs(spark):
    for seed in range(2):
        texts = made_up_texts(seed)
        assert sorted(found_rows(spark, texts), key=str) == sorted(plain_variants(texts), key=str)


def test_forms_lead_to_the_last_one(spark):
    texts = ["abcdefg " * 3000, "abcdefgh " * 300, "abcdefghi " * 30, "abcdefghij " * 3]
    rows = {r[0]: r for r in found_rows(spark, texts)}
    assert rows["abcdefghij"] == ("abcdefghij", "abcdefghi", "abcdefg", 3, 1, 30)
    assert rows["abcdefg"][1:3] == (None, "abcdefg")


def test_empty_tables(spark):
    assert found_rows(spark, []) == [] and found_rows(spark, [None, "short"]) == []
