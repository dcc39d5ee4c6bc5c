"""Spelling variants: words one letter apart, found with pairs of trie nodes.

A trie of all words gives each beginning of a word a number, a trie of the reversed words each
ending. Leaving out the letter at one place of a word leaves a beginning and an ending, so a
pair of numbers. Words with the same pair differ in that letter alone; a word that a pair cuts
between two letters lacks the letter. Joining on the pairs thus gives exactly the words at a
distance of one inserted, deleted or replaced letter, without comparing any texts.

A node's number is that of the partition which made it and a count. Words are numbered in
sorted order, so only the beginnings shared by the last word of one partition and the first of
the next are made twice; those take the number of the earlier partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farcast.llm.arrow import in_batches, rows_of
from farcast.workspace import new_run_dir

PART_BITS = 40
HELD_WORDS = 400_000
BATCH_WORDS = 20_000


def letter_bytes() -> bytes:
    """What each Latin-1 character becomes: A-Z lower case, other letters themselves, the rest
    a space."""
    kept = {*range(0x61, 0x7B), *range(0xC0, 0x100)}
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in kept else 32 for b in range(256))


LETTER_BYTES = letter_bytes()


def words_of(text: str | None) -> list[bytes]:
    """Longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, one byte per letter; only A-Z
    are lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTER_BYTES).split()


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """word and n for all words of min_length letters that occur min_count times or more."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: Counter = Counter()
        for (text,) in rows_of(batches, "text"):
            held.update([w for w in words_of(text) if len(w) >= min_length])
            if len(held) >= HELD_WORDS:
                yield from ((w.decode("latin-1"), n) for w, n in held.items())
                held.clear()
        yield from ((w.decode("latin-1"), n) for w, n in held.items())

    parts = docs.select(F.col(text).alias("text")).mapInArrow(lambda b: in_batches(counts(b), schema, limit=BATCH_WORDS), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def shared_length(one: str, other: str) -> int:
    """How many letters two words share at their beginning."""
    for at, (a, b) in enumerate(zip(one, other)):
        if a != b:
            return at
    return min(len(one), len(other))


def stored(rows: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_trie_path(words: DataFrame, spelled, name: str) -> DataFrame:
    """Add the trie nodes of all beginnings of `spelled`, from the empty one (-1) to the whole.

    Numbers of whole words ascend in the order of their code points.
    """
    spark, others = words.sparkSession, words.columns
    fields = [*words.schema.fields]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in fields), "spelled string, part int", f"{name} array<long>"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made, before, path = TaskContext.get().partitionId(), 0, "", [-1]
        for batch in batches:
            paths = []
            for word in batch.column("spelled").to_pylist():
                shared = shared_length(before, word)
                first = (part << PART_BITS) + made
                made += len(word) - shared
                path = [*path[: shared + 1], *range(first, first + len(word) - shared)]
                before = word
                paths.append(path)
            new = [pa.array([part] * batch.num_rows, pa.int32()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "part", name])

    ordered = words.withColumn("spelled", spelled).repartitionByRange("spelled").sortWithinPartitions("spelled")
    numbered = stored(ordered.mapInArrow(number, schema), "trie")
    ends = numbered.groupBy("part").agg(F.min("spelled"), F.max("spelled"), F.max_by(name, "spelled")).orderBy("part").collect()
    taken, last, last_path = [], "", [-1]
    for part, first, word, path in ends:
        shared = last_path[: shared_length(last, first) + 1]
        if len(shared) > 1:
            taken.append((part, shared[1:]))
        own = part << PART_BITS
        last, last_path = word, [shared[n - own + 1] if 0 <= n - own < len(shared) - 1 else n for n in path]
    earlier = spark.createDataFrame(taken, "part int, earlier array<long>")
    own = f"x - shiftleft(cast(part as long), {PART_BITS})"
    path = F.expr(f"transform({name}, x -> if({own} between 0 and size(earlier) - 1, earlier[int({own})], x))")
    return numbered.join(earlier, "part", "left").select(*others, F.when(F.col("earlier").isNull(), F.col(name)).otherwise(path).alias(name))


def near_words(words: DataFrame) -> DataFrame:
    """id, n_near and best (n and id) for each word with words one letter away.

    words has id, n, and the paths `starts` and `endings` of both tries. best is the near word
    with the largest n, then the smallest id. Each pair of nodes holds at most one word per
    letter and one without it, so no group grows with the table.

    Of equal letters in a row, leaving out any gives the same shorter word: only the first
    counts for it.
    """
    left_out = F.expr("""transform(sequence(1, size(starts) - 1), i -> struct(
        starts[i - 1] as start, endings[size(starts) - 1 - i] as ending,
        if(i > 1 and substr(word, i, 1) = substr(word, i - 1, 1), 1, 2) as kind))""")
    between = F.expr("transform(sequence(0, size(starts) - 1), i -> struct(starts[i] as start, endings[size(starts) - 1 - i] as ending, 0 as kind))")
    pairs = words.select("id", "n", F.explode(F.concat(left_out, between)).alias("pair")).select("id", "n", "pair.*")
    group = Window.partitionBy("start", "ending").orderBy(F.desc("n"), "id")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place, kind = F.row_number().over(group), F.col("kind")
    met = pairs.select(
        "id", "kind", F.count(F.lit(1)).over(whole).alias("size"), place.alias("place"),
        *(F.sum((kind == k).cast("int")).over(whole).alias(f"kind{k}") for k in (0, 2)),
        *(F.nth_value(c, k).over(whole).alias(f"{c}{k}") for c in ("n", "id") for k in (1, 2)),
    ).where("size > 1")
    others = F.when(kind == 0, F.col("kind2")).when(kind == 2, F.col("size") - 1).otherwise(F.col("size") - 1 - F.col("kind0"))
    best = F.when(F.col("place") == 1, F.struct((-F.col("n2")).alias("n"), F.col("id2").alias("id"))).otherwise(F.struct((-F.col("n1")).alias("n"), F.col("id1").alias("id")))
    return met.groupBy("id").agg(F.sum(others).alias("n_near"), F.min(best).alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """id and root: where each id's chain of links (id, form_id) ends.

    Each round doubles the length of chains that are followed. Chains have no circles.
    """
    links = links.select("id", F.col("form_id").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for all words of min_length letters or more.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, that
    occur at least min_count times (n) in all texts. Two are near if one letter inserted,
    deleted or replaced makes them equal; n_near counts a word's near words. Its form is the
    most frequent of them (ties: the first in code-point order) if that occurs at least factor
    times as often, else null. root follows the forms to the last, and is the word itself
    without one. Null texts have no words, and an empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, so that forms lead to ever more frequent words")
    words = with_trie_path(stored(count_words(docs, text, min_length, min_count), "words"), F.col("word"), "starts")
    words = with_trie_path(words, F.reverse("word"), "endings").withColumn("id", F.element_at("starts", -1))
    near = near_words(words).withColumn("form_n", -F.col("best.n")).withColumn("form_id", F.col("best.id"))
    found = words.select("id", "word", "n").join(near, "id", "left").withColumn("has_form", F.col("form_n") >= factor * F.col("n"))
    found = stored(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                *(F.when(F.col("has_form"), F.col(c)).alias(c) for c in ("form_id", "form_n"))), "near-words")
    named = found.select("id", "word")
    roots = follow(found.where("form_id is not null").select("id", "form_id"))
    forms = found.where("form_id is not null").select("id", "form_id").join(roots, "id")
    forms = forms.join(named.toDF("form_id", "form"), "form_id").join(named.toDF("root", "root_word"), "root")
    return found.join(forms.select("id", "form", "root_word"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
