"""The prefix trie of conversations, with totals of every subtree by time-forward processing.

A node stands for one sequence of first turns. What a node passes to its parent is ready once
all nodes below it are done, so nodes are worked off from the deepest level up, in an order
that Spark sorts externally, and totals wait for their parents in a priority queue that spills
to disk. The trie is cut into shards for that: a shard is a largest subtree that holds only a
small share of all prefixes. The few nodes above the shards then get the totals of shard roots
in the same way. A first turn that very many conversations share thus stays above the cut.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcast.llm.arrow import in_batches, rows_of
from farcast.workspace import new_run_dir

STEP_FIELDS = {"conv_id": "long", "depth": "long", "node": "binary", "parent": "binary", "n_chars": "long", "last": "boolean"}
NODE_FIELDS = {
    "node": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "n_convs": "long",
    "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "parent_conv_id": "long",
}
KINDS = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
ROOT = bytes(16)
ABOVE_SHARDS = 1000
ID_BLOCK_BITS = 16


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, KINDS[kind]) for name, kind in fields.items()])


class SpillingQueue:
    """A priority queue of tuples; beyond `limit` they move to disk as a sorted run.

    Only the first tuple of each run stays in memory. Runs are unnamed scratch files of the
    task, which vanish with it.
    """

    def __init__(self, limit: int = 200_000):
        self.limit, self.held, self.runs, self.known = limit, [], {}, 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, (item, -1))
        if len(self.held) > self.limit + len(self.runs):
            self.spill()

    def spill(self) -> None:
        run = tempfile.TemporaryFile()
        for entry in sorted(e for e in self.held if e[1] < 0):
            pickle.dump(entry[0], run)
        self.held = [e for e in self.held if e[1] >= 0]
        heapq.heapify(self.held)
        pickle.dump(None, run)
        run.seek(0)
        self.known += 1
        self.runs[self.known] = run
        self.refill(self.known)

    def refill(self, run: int) -> None:
        item = pickle.load(self.runs[run])
        if item is None:
            self.runs.pop(run).close()
        else:
            heapq.heappush(self.held, (item, run))

    def pop(self) -> tuple:
        item, run = heapq.heappop(self.held)
        if run >= 0:
            self.refill(run)
        return item

    def first(self) -> tuple | None:
        return self.held[0][0] if self.held else None


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of STEP_FIELDS: every prefix of every conversation, the empty one included.

    turns has conv_id, turn, role and text; turns with equal numbers stand in a fixed order.
    Texts are read only to be hashed and measured. A node is named by a 128-bit hash of its
    turns; last marks the whole conversation.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    digest = F.unhex(F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said)))
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("is_turn"), F.col("turn"), digest.alias("digest"), F.length(said[1]).cast("long").alias("n_chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.selectExpr("cast(conv_id as long) conv_id", "0 as is_turn").distinct(), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        step = None
        for conv_id, is_turn, digest, n_chars in rows_of(batches, "conv_id", "is_turn", "digest", "n_chars"):
            if step is None or step[0] != conv_id:
                if step:
                    yield (*step, True)
                step = (conv_id, 0, ROOT, None, 0)
            if is_turn:
                yield (*step, False)
                node = hashlib.blake2b(step[2] + digest, digest_size=16).digest()
                step = (conv_id, step[1] + 1, node, step[2], n_chars)
        if step:
            yield (*step, True)

    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "digest")
    schema = arrow_schema(STEP_FIELDS)
    return ordered.mapInArrow(lambda batches: in_batches(walk(batches), schema), ddl(STEP_FIELDS))


def pass_totals_up(nodes: DataFrame) -> DataFrame:
    """Rows of NODE_FIELDS with the totals of whole subtrees.

    nodes has those fields and `shard`, the node whose subtree the row is in, with totals that
    reach it from outside its shard. parent_conv_id stays null for the tops of shards.
    """

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        waiting = SpillingQueue()
        for shard, *row in rows_of(batches, "shard", *NODE_FIELDS):
            node, parent, depth, conv_id, n_convs, n_children, n_leaves, saved, _ = row
            while (message := waiting.first()) and message[:2] == (-depth, node):
                _, _, child, *rest = waiting.pop()
                yield child, node, *rest, conv_id
                n_children, n_leaves, saved = n_children + 1, n_leaves + rest[-2], saved + rest[-1]
            totals = (depth, conv_id, n_convs, n_children, n_leaves if n_children else 1, saved)
            if node == shard:
                yield node, parent, *totals, None
            else:
                waiting.push((1 - depth, parent, node, *totals))

    schema = arrow_schema(NODE_FIELDS)
    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.mapInArrow(lambda batches: in_batches(climb(batches), schema), ddl(NODE_FIELDS))


def list_digests(steps: DataFrame) -> DataFrame:
    """node and ends_sha256: the hash of the comma-joined ids of conversations that end there.

    Ids are joined in blocks of neighbouring ids, each bounded in size; the blocks of a node
    are then hashed one after another without being held together.
    """
    block = F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = steps.where("last").groupBy("node", block).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for node, ids in rows_of(batches, "node", "ids"):
            if node == current:
                digest.update(b",")
            else:
                if current:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode("ascii"))
        if current:
            yield current, digest.hexdigest()

    fields = {"node": "binary", "ends_sha256": "string"}
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block")
    return ordered.mapInArrow(lambda batches: in_batches(digests(batches), arrow_schema(fields)), ddl(fields))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, above_shards: int = ABOVE_SHARDS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    conv_id is the smallest conversation that starts with it, parent_conv_id that of the
    sequence without its last turn. n_convs counts the conversations that start with it,
    n_children the sequences one turn longer, n_leaves the sequences in its subtree that
    nothing continues; a subtree includes its top. saved_tokens sums, over the subtree, the
    characters of a node's last text for each conversation after the first. ends_sha256 is
    the hash of the ids that end there, ascending and comma-joined.

    Null roles and texts count as empty. conversations may name ids (conv_id) without turns,
    which belong to the empty sequence. Rows without a conversation id are left out, and no
    conversations give no rows. above_shards bounds the nodes above the cut between shards.
    """
    spark = turns.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_run_dir(spark, label)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    steps = stored(prefixes(turns, conversations), "prefixes")
    counted = steps.groupBy("node", "parent", "depth", "n_chars").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stored(counted, "trie-nodes")
    limit = steps.count() // above_shards + 1
    top = stored(nodes.where(F.col("n_convs") > limit), "trie-top")
    entered = steps.join(top.select("node"), "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))

    def with_totals(rows: DataFrame, given: dict | None = None) -> DataFrame:
        given = given or dict.fromkeys(("n_children", "n_leaves", "saved"), F.lit(0).cast("long"))
        return rows.select(
            "shard", "node", "parent", "depth", "conv_id", "n_convs", given["n_children"].alias("n_children"), given["n_leaves"].alias("n_leaves"),
            (given["saved"] + (F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"), F.lit(None).cast("long").alias("parent_conv_id"),
        )

    below = nodes.where(F.col("n_convs") <= limit).join(entered, "conv_id")
    below = stored(pass_totals_up(with_totals(below)), "trie-shards")
    tops = below.where("parent_conv_id is null and parent is not null")
    handed_up = tops.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    given = {to: F.coalesce(of, F.lit(0)) for to, of in (("n_children", "children"), ("n_leaves", "leaves"), ("saved", "saved"))}
    above = pass_totals_up(with_totals(top.join(handed_up, "node", "left").withColumn("shard", F.lit(ROOT)), given))
    joined = tops.drop("parent_conv_id").join(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    inside = below.where("parent_conv_id is not null or parent is null")
    return (
        inside.unionByName(joined).unionByName(above).join(list_digests(steps), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
