"""The prefix trie against a plain one kept in dictionaries; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random

from farcast.llm.conversation_trie import SpillingQueue, prefix_trie


def plain_trie(turns: list[tuple], others: list[int]) -> list[tuple]:
    convs = {c: [] for c in [*others, *(t[0] for t in turns)] if c is not None}
    for conv_id, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        convs[conv_id].append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv_id, said in convs.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def found_rows(spark, turns: list[tuple], others: list[int], **options) -> list[tuple]:
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(o,) for o in others], "conv_id long")
    return [tuple(r) for r in prefix_trie(frame, ids, **options).collect()]


def test_trie_matches_a_plain_one(spark):
    chance = random.Random(8)
    said = [("user", "hi"), ("user", "Übung"), ("assistant", None), (None, "a"), ("assistant", "a" * 3000), ("", "")]
    turns = [(c, t, *chance.choice(said[: 2 + t])) for c in range(-3, 60) for t in range(chance.randrange(0, 6))]
    turns += [(c, t, "user", "same") for c in range(100, 180) for t in range(4)]
    turns += [(200, None, "user", "first"), (200, 0, "user", "then"), (None, 0, "user", "lost"), (201, 1, "user", "twice"), (201, 1, "user", "twice")]
    others = [*range(0, 70), 300]
    plain = sorted(plain_trie(turns, others), key=str)
    assert sorted(found_rows(spark, turns, others), key=str) == plain
    assert sorted(found_rows(spark, turns, others, above_shards=5), key=str) == plain


def test_empty_tables_and_conversations_without_turns(spark):
    assert found_rows(spark, [], []) == []
    assert found_rows(spark, [], [4, 2]) == plain_trie([], [4, 2])


def test_queue_keeps_its_order_when_it_spills():
    chance, queue, expected, got = random.Random(2), SpillingQueue(limit=10), [], []
    for _ in range(3):
        for item in [(chance.randrange(1000), i) for i in range(200)]:
            queue.push(item)
            expected.append(item)
        expected.sort()
        for _ in range(150):
            assert queue.first() == expected[0]
            got.append(queue.pop())
            assert got[-1] == expected.pop(0)
    while queue.first():
        assert queue.pop() == expected.pop(0)
    assert not expected
