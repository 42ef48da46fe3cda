"""The trie of conversations by their shared beginnings, with totals of every subtree.

Every beginning of a conversation gets a key: sums of hashes of its turns and their places. Sums run
over a sorted table and are carried from task to task, so a conversation of any length is spread.
Beginnings with equal keys are one node.

Totals of subtrees are passed upwards in reverse level order. Nodes that many conversations share
are cut off as the upper part; what hangs below them falls into shards of bounded width. In a
shard, nodes are sorted deepest first, and each sends its totals to its parent through a priority
queue, which yields them when the parent's turn comes and spills to disk when it grows. The shards'
roots then send theirs to the upper part, which goes through the same process.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# The upper part of the trie has at most this many nodes, each shared by at least so many conversations.
UPPER_NODES = 50_000
LEAST_SHARED = 1_000
# Messages that a queue holds in memory.
QUEUE_ROOM = 500_000

TOTALS = "n_children long, n_leaves long, saved_tokens long"
KEY = "struct<a: long, b: long>"


def sorted_by_group(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` sorted by ``group`` and ``order`` over all tasks, with ``_part`` and ``_row`` of the sort."""
    rows = materialize(rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id()))
    return rows.withColumn("_part", F.shiftright("_row", 33))


def with_sums_before(rows: DataFrame, group: str, sums: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over the earlier rows of the group, for the result of :func:`sorted_by_group`.

    Sums start anew in each part of the sort. Each part has at most one group that began earlier, so
    what is carried over is a table with one row per part, small enough to be sent to all tasks.
    """
    rows = rows.withColumns({f"_v_{name}": value for name, value in sums.items()})
    here = Window.partitionBy("_part", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = rows.groupBy("_part", group).agg(*[F.sum(f"_v_{name}").alias(f"_v_{name}") for name in sums])
    carried = per_part.select("_part", group, *[F.sum(f"_v_{name}").over(earlier).alias(f"_c_{name}") for name in sums]) \
                      .where(F.col(f"_c_{next(iter(sums))}").isNotNull())
    before = {name: F.coalesce(F.sum(f"_v_{name}").over(here), F.lit(0)) for name in sums}
    summed = rows.withColumns(before).join(F.broadcast(carried), ["_part", group], "left")
    return (summed.withColumns({name: F.col(name) + F.coalesce(f"_c_{name}", F.lit(0)) for name in sums})
                  .drop(*[f"_{kind}_{name}" for name in sums for kind in "vc"]))


def _key(*parts: Column) -> Column:
    """Two hashes, so that different parts practically never share a key."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("b"), *parts).alias("b"))


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words`` for every turn: the beginning it ends and the one before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0))
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", _key(role, text).alias("said"), words.alias("words"))
    placed = with_sums_before(sorted_by_group(said, "conv_id", [F.col("turn").asc_nulls_first(), F.col("said")]),
                              "conv_id", {"place": F.lit(1).cast("long")})
    in_place = _key("place", "said")
    number = lambda half: in_place[half].cast("decimal(20,0)")
    summed = with_sums_before(placed, "conv_id", {"sum_a": number("a"), "sum_b": number("b")})
    after = _key(F.col("place") + 1, (F.col("sum_a") + number("a")).cast("decimal(38,0)"), (F.col("sum_b") + number("b")).cast("decimal(38,0)"))
    before = _key("place", F.col("sum_a").cast("decimal(38,0)"), F.col("sum_b").cast("decimal(38,0)"))
    return summed.select("conv_id", (F.col("place") + 1).alias("depth"), after.alias("node"),
                         F.when(F.col("place") > 0, before).otherwise(_root()).alias("parent"), "words")


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


class SpillingQueue:
    """A priority queue of (time, message) that moves its content to disk when it exceeds its room."""

    def __init__(self, room: int = QUEUE_ROOM):
        self.room, self.heap, self.runs = room, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.room:
            run = self._read(sorted(self.heap))
            self.heap = []
            heapq.heappush(self.runs, (next(run), len(self.runs), run))

    @staticmethod
    def _read(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for item in items:
                pickle.dump(item, file)
            n = len(items)
            items.clear()
            file.seek(0)
            for _ in range(n):
                yield pickle.load(file)

    def take(self, time: tuple) -> Iterator[tuple]:
        """Remove what is due up to ``time`` and yield the messages for just that time."""
        while self.heap and self.heap[0][0] <= time:
            item = heapq.heappop(self.heap)
            if item[0] == time:
                yield item[1]
        while self.runs and self.runs[0][0][0] <= time:
            item, number, run = heapq.heappop(self.runs)
            if item[0] == time:
                yield item[1]
            following = next(run, None)
            if following is not None:
                heapq.heappush(self.runs, (following, number, run))


def _pass_totals_upwards(nodes: DataFrame, room: int) -> DataFrame:
    """``node``, ``parent`` and totals of the subtrees in each partition of ``nodes``.

    ``nodes`` come with the totals of children that are already finished and lie elsewhere."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(room)
        for batch in batches:
            rows = []
            for depth, node, parent, n_convs, words, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                for more in queue.take((-depth, node["a"], node["b"])):
                    children, leaves, saved = children + 1, leaves + more[0], saved + more[1]
                leaves = leaves or 1
                saved += (n_convs - 1) * words
                rows.append((node, parent, children, leaves, saved))
                if parent:
                    queue.push(((1 - depth, parent["a"], parent["b"]), (leaves, saved)))
            kinds = [batch.schema.field("node").type] * 2 + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], kind) for kind in kinds],
                                             ["node", "parent", "n_children", "n_leaves", "saved_tokens"])

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "node").select(
        "depth", "node", "parent", "n_convs", "words", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                                         for c in ("n_children", "n_leaves", "saved_tokens")])
    return ordered.mapInArrow(send, f"node {KEY}, parent {KEY}, {TOTALS}")


def _of_children(totals: DataFrame) -> DataFrame:
    """Totals of finished nodes added up per parent, as ``node``."""
    return totals.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends(last: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids, in order, of the conversations that end in each node.

    Ids are joined to pieces of text where they lie after a sort; only pieces meet for the digest."""

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[tuple, list[int]] = {}
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault((a, b), []).append(conv_id)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "first": ids[0], "ids": ",".join(map(str, ids))}
                                              for (a, b), ids in pieces.items()],
                                             pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        result = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.string()])], ["a", "b", "ends_sha256"])
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    found.update(b",")
                else:
                    if node:
                        rows.append((*node, found.hexdigest()))
                    node, found = (a, b), hashlib.sha256()
                found.update(ids.encode())
            yield result(rows)
        yield result([(*node, found.hexdigest())] if node else [])

    pieces = last.select("node.a", "node.b", "conv_id").orderBy("a", "b", "conv_id") \
                 .mapInArrow(join_ids, "a long, b long, first long, ids string")
    digests = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, upper_nodes: int = UPPER_NODES,
               least_shared: int = LEAST_SHARED, queue_room: int = QUEUE_ROOM) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and equal ones by a hash of what is said. A null role or
    text counts as empty; rows without a ``conv_id`` are left out; repeated rows are turns of their own;
    other columns are ignored. ``conversations`` names all ids if some have no turns. Columns:

    - ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns, 0 for the root
    - ``parent_conv_id``: the ``conv_id`` of the beginning that is one turn shorter, null for the root
    - ``n_convs``: conversations that begin so; ``n_children``: different next turns
    - ``n_leaves`` and ``saved_tokens``: over the subtree, the nodes without children, and the words that need
      not be processed again if each node is processed once for all its conversations
    - ``ends_sha256``: digest of the ids of the conversations that end here, in order and joined by commas

    Without any conversation there are no rows.
    """
    beginnings = materialize(conversation_beginnings(turns))
    ids = (conversations or turns).select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast(KEY).alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("words"), "conv_id", "n_convs")
    nodes = materialize(beginnings.groupBy("node").agg(
        F.struct(F.first("parent.a").alias("a"), F.first("parent.b").alias("b")).alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).union(root))

    shared = nodes.where("n_convs > 1 OR depth = 0")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left")
    # below a node of one conversation there is only the rest of it: one leaf, and nothing saved
    singles = nodes.where("n_convs = 1 AND depth > 0 AND parent_conv_id IS NOT NULL").select(
        "parent", F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))

    least = max(least_shared, -(-beginnings.count() // upper_nodes))
    is_upper = (F.col("n_convs") >= least) | (F.col("depth") == 0)
    # at most upper_nodes rows and the root, as each takes up ``least`` of the beginnings
    upper = F.broadcast(shared.where(is_upper).select("node"))
    shards = beginnings.join(upper, "node", "left_anti").groupBy("conv_id").agg(
        *[F.min_by(f"node.{half}", "depth").alias(f"shard_{half}") for half in "ab"])
    lower = shared.where(~is_upper).join(shards, "conv_id").join(_of_children(singles), "node", "left").repartition("shard_a", "shard_b")
    lower = materialize(_pass_totals_upwards(lower, queue_room))
    finished = lower.select("parent", "n_leaves", "saved_tokens").union(singles)
    finished = _of_children(finished.join(upper.withColumnRenamed("node", "parent"), "parent", "left_semi"))
    top = shared.where(is_upper).join(finished, "node", "left").coalesce(1)
    totals = lower.union(_pass_totals_upwards(top, queue_room)).drop("parent")

    last = beginnings.groupBy("conv_id").agg(
        F.struct(*[F.max_by(f"node.{half}", "depth").alias(half) for half in "ab"]).alias("node"))
    ends = _ends(ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node")))
    return nodes.join(totals, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.col("ends_sha256").isNull().cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
