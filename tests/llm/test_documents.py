"""Document operators against brute force and planted cases; all texts are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from farcast.llm import boosting, chat, fingerprints, near_duplicates, personal_data, quality, warc
from farcast.llm.encoding import default_tokenizer


def made_up_text(seed: int, words: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(chance.randrange(2, 9))) for _ in range(words))


def test_fingerprints_follow_shared_passages():
    one, other = made_up_text(1, 300), made_up_text(2, 300)
    half = len(one) // 2
    texts = [one, one, one[:half] + other[half:], "shift " + one, other, None, "", "a" * 5000]
    prints = fingerprints.fingerprint_texts([t if t is None else t.encode() for t in texts])
    alone = [fingerprints.fingerprint_texts([t if t is None else t.encode()])[0] for t in texts]
    assert prints == alone and prints[0] == prints[1] and prints[5] == prints[6]
    import pandas as pd

    like = fingerprints.likeness.func(pd.Series([prints[0]] * 5 + [prints[5]]), pd.Series([*prints[:5], prints[6]]))
    assert like[0] == like[1] == like[5] == 1 and 0.15 < like[2] < 0.6 and like[3] > 0.85 and like[4] < 0.1


def test_fingerprint_bits_match_a_plain_count():
    texts = ["One two  three\tfour", "a b", "Ä\u00a0b c\nd É", "x " * 300, made_up_text(8), " ", ""]
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text.encode()) & (1 << 64) - 1 == bits


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("long_list", [4, 64])
def test_near_links_match_brute_force(spark, max_bits, long_list):
    """Clusters around 30 values, and many values that share all bytes but two."""
    chance = random.Random(3)
    seeds = [chance.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    values = {s ^ sum(1 << b for b in chance.sample(range(64), n)) for s in seeds for n in (0, 1, 2, 3, 4) for _ in range(6)}
    values |= {seeds[0] ^ chance.getrandbits(16) for _ in range(150)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = near_duplicates.near_links(frame, max_bits, long_list)
    groups = near_duplicates.connected_components(links).collect()
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    sizes = Counter(root(v) for v in signed)
    assert {r["node"]: r["component"] for r in groups} == {v: root(v) for v in signed if sizes[root(v)] > 1}


def test_near_duplicate_documents(spark):
    text = made_up_text(4, 400)
    rows = [(5, text, "x"), (2, text.upper(), "x"), (9, text, "x"), (9, text, "x"), (7, None, "x"), (8, " \n", "x"), (None, made_up_text(6), "x"), (1, made_up_text(7), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {5: 2, 2: 2, 9: 2, 7: 7, 8: 7, None: None, 1: 1}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 7]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_boosted_trees_learn_and_keep_their_order():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] < 0.7)).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000], (1, -1, 0))
    assert np.mean((trees.margin(x[3000:]) > 0) == (y[3000:] == 1)) > 0.97
    steps = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.6), np.full(50, 0.5)])
    assert (np.diff(trees.margin(steps)) >= 0).all()
    assert boosting.fit_trees(x[:0], y[:0]).margin(x[:2]).shape == (2,)


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    trees = quality.fit_quality(docs, labels.where("doc_id % 4 != 0"))
    judged = quality.score_quality(docs, spark.sparkContext.broadcast(trees)).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good = [r["kept"] for r in judged if r["quality"] == 1 and not r["base_failed"]]
    bad = [r["kept"] for r in judged if r["quality"] == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1


def test_quality_counts():
    words = "one two three four five six seven eight nine ten"
    counts = quality.statistics(f"{words}\n\n{words}\nend # é".encode())[0]
    assert counts == [23, 83, 1, 1, 20]
    assert quality.statistics(b"")[0] == [0, 0, 0, 0, 0]
    assert quality.fails_rules(9, 0) and quality.fails_rules(10, 3) and not quality.fails_rules(10, 2)


def test_conversations_read_back(spark):
    marks = "\\### Assistant: </turn> ok <turn>x<says> \\\\ <|endoftext|> é 😀 "
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", marks), (1, 2, "assistant", "  \n\nspaces "), (2, None, None, None), (3, 0, "assistant", "a"), (3, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for max_chars in (10, 4_000_000):
        found = {r["conv_id"]: r for r in chat.summarize_conversations(chat.format_conversations(turns, max_chars=max_chars)).collect()}
        learned = marks + "  \n\nspaces "
        assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and found[1]["loss_chars"] == len(learned)
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in rows[:3])
        assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (found[2]["n_turns"], found[2]["loss_chars"], found[3]["n_turns"], found[3]["loss_chars"]) == (1, 0, 2, 2)


def test_chat_ids_and_masks_match_the_library():
    """Against the tokenizer's own ids and offsets, on made-up turns of marks and odd characters."""
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder, chance = chat.chat_encoder(file.read()), random.Random(4)
    parts = ["<turn>", "</turn>", "<says>", "\\", "<|endoftext|>", " ", "  ", "\n", "word", " word", "'ll", "é", "😀", "日本", "12", ".", "<"]
    for _ in range(500):
        turns = [(chance.choice(["user", "assistant", ""]), "".join(chance.choices(parts, k=chance.randrange(9)))) for _ in range(chance.randrange(6))]
        text, spans = chat.render(turns)
        whole, ids = encoder.encoder.tokenizer.encode(text, add_special_tokens=False), encoder.encode(text)
        assert ids.tolist() == whole.ids and encoder.decode(ids) == text
        learned = [(len(text.encode()[:a].decode()), len(text.encode()[:b].decode())) for a, b in spans]
        expected = [any(a <= start and end <= b for a, b in learned) for start, end in whole.offsets]
        assert chat.loss_mask(encoder.ends(ids), spans).tolist() == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.summarize_conversations(chat.format_conversations(none)).count() == 0


def test_digests_of_common_kinds_are_checked():
    """A made-up record whose block digest is written as crawlers write it."""
    block = b"made-up block"
    for name in ("sha1", "md5", "sha256"):
        found = hashlib.new(name, block).digest()
        for value in (found.hex(), base64.b32encode(found).decode()):
            head = f"WARC/1.0\r\nWARC-Block-Digest: {name}:{value}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            assert warc.parse_record(head + block + b"\r\n\r\n", 0)[2] == ""
            assert warc.parse_record(head + block.upper() + b"\r\n\r\n", 0)[2] == "wrong block digest"


def test_damaged_archives_are_salvaged():
    plain = [warc.record("response", f"urn:page:{i}", "http://a.example/", b"<p>%d</p>" % i * 50, "0") for i in range(6)]
    packed = [warc.gzip_member(r) for r in plain]
    damaged = packed[1][:60] + b"\xff" * 10 + packed[1][70:]
    cut = plain[3][: len(plain[3]) // 2]
    data = packed[0] + damaged + packed[2] + b"\0\0" + cut + plain[4] + b"junk" + packed[5]
    found = list(warc.salvage(data))
    assert [f["warc-record-id"] for _, _, f, _ in found if f] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    gaps = [(at, size) for at, size, f, _ in found if not f]
    assert gaps == [(len(packed[0]), len(damaged)), (data.index(cut), len(cut)), (data.index(b"junk"), 4)]


@pytest.mark.parametrize("level", [0, 6])
def test_valid_records_of_a_damaged_member_are_salvaged(level):
    """Made-up records in one gzip member, deliberately damaged."""
    texts = [made_up_text(i, 3000).encode() for i in range(6)]
    plain = [warc.record("response", f"urn:page:{i}", "http://a.example/", text, "0") for i, text in enumerate(texts)]
    pack = lambda records: gzip.compress(b"".join(records), level)
    ids = lambda found: [int(f["warc-record-id"][10:-1]) for _, _, f, _ in found if f]
    after = warc.gzip_member(plain[5])

    one_bad = pack([*plain[:2], plain[2].replace(texts[2][:9], b"#########"), *plain[3:5]])
    found = list(warc.salvage(one_bad + after))
    start = len(plain[0] + plain[1])
    assert ids(found) == [0, 1, 3, 4, 5] and {(at, size) for at, size, _, _ in found} == {(0, len(one_bad)), (len(one_bad), len(after))}
    assert [p for *_, f, p in found if not f] == [f"wrong block digest, unpacked bytes {start} to {start + len(plain[2])} of the member"]

    whole = pack(plain[:5])
    cut = whole[: len(whole) * 7 // 10]
    found = list(warc.salvage(cut + after))
    assert ids(found) == [0, 1, 2, 5] and found[-1][0] == len(cut) and any("gzip member" in p for *_, p in found)
    assert ids(warc.salvage(cut)) == [0, 1, 2]
    assert ids(warc.salvage(gzip.compress(b"") + after)) == [5]

    wrong_sum = whole[:-8] + bytes(b ^ 255 for b in whole[-8:-4]) + whole[-4:]
    found = list(warc.salvage(wrong_sum + after))
    assert ids(found) == [0, 1, 2, 3, 4, 5] and len(found) == 7


def test_pages_survive_the_archive(spark, scratch):
    page = "<p>é same page</p>" * 20
    rows = [(1, "http://a.example/x y", page), (2, None, page), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", page + "!"), (8, "http://a.example/" + "long/" * 20_000 + "WARC/1.1", "long url")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == 8 and all(r["problem"] is None for r in found.values())
    assert found["urn:page:8"]["target_uri"] == rows[7][1] and found["urn:page:8"]["payload"] == b"long url"
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {"urn:page:2": "urn:page:1"}
    assert found["urn:page:1"]["payload"].decode() == page and found["urn:page:2"]["payload_bytes"] == len(page.encode())


def test_pages_crawled_again_keep_each_payload(spark, scratch):
    one, two, new = ("<p>%s</p>" % word * 40 for word in ("one", "two", "new"))
    rows = [(1, "u", one), (2, "u", two), (3, "u", one), (3, "u", new), (4, "u", one), (4, "u", two), (5, "u", new), (5, "u", new)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = warc.read_archives(spark, f"{scratch}/warc").collect()
    name = {hashlib.sha256(html.encode()).hexdigest(): html for html in (one, two, new)}
    assert sorted((int(r["record_id"][9:]), r["target_uri"], name[r["payload_digest"]]) for r in found) == sorted(rows)
    revisits = [(r["record_id"][9:], r["refers_to"][9:]) for r in found if r["record_type"] == "revisit"]
    assert sorted(revisits) == [("3", "1"), ("4", "1"), ("4", "2"), ("5", "3"), ("5", "3")]


def test_personal_data_spans_and_redaction(spark):
    """Made-up addresses and numbers; the second row has a phone and a card side by side."""
    card = "4041894974608795"
    rows = [
        (1, f"é mail ab.c@x-y.example.com, a@b.cd_e@f.gh ip 10.0.0.255 999.1.1.1 card {card} tel +1 (988) 555-2485.", 3),
        (2, f"call +1 (605) 555-9305 {card} now", 3), (3, None, None), (4, "", 0), (5, "clean 12 text", 13),
    ] + [(10 + i, f"tel +1 ({200 + i}) 555-{1000 + i} or {card} x 1234123412341234 y", 0) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    fitted = personal_data.fit_proposals(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, *fitted).collect()}
    values = [(s["kind"], s["value"]) for s in found[1]["base"]]
    assert values == [("email", "ab.c@x-y.example.com"), ("email", "a@b.cd"), ("email", "_e@f.gh"), ("ip", "10.0.0.255"), ("card", card), ("phone", "+1 (988) 555-2485")]
    text = rows[0][1]
    assert all(text[s["start"] : s["end"]] == s["value"] for s in found[1]["base"])
    assert [s["kind"] for s in found[2]["spans"]] == ["card", "phone"] and not found[3]["spans"] and not found[5]["spans"]
    redacted = {r["doc_id"]: r for r in personal_data.redact(docs, *fitted).collect()}
    assert redacted[2]["text"] == "call [PHONE] [CARD] now" and redacted[2]["n_chars"] == 23
    assert redacted[3]["text"] is None and redacted[5] == docs.where("doc_id = 5").first()
    assert personal_data.find_personal_data(docs.limit(0), *personal_data.fit_proposals(docs.limit(0))).count() == 0


def test_copies_do_not_crowd_out_other_personal_data(spark):
    """Made-up numbers; the copies alone would fill the proposals that are learned from."""
    card = "4041894974608795"
    rows = [(i, f"tel +1 ({200 + i}) 555-{1000 + i} or {card} x {1234123412341234 + i} y") for i in range(150)]
    rows += [(1000 + i, f"copy {i % 20} tel +1 (988) 555-24{i % 20 + 10}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fitted = personal_data.fit_proposals(docs, max_proposals=600)
    side_by_side = spark.createDataFrame([(1, f"call +1 (605) 555-9305 {card} now")], docs.schema)
    assert [s["kind"] for s in personal_data.find_personal_data(side_by_side, *fitted).first()["spans"]] == ["card", "phone"]
