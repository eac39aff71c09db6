"""Conversations merged into a trie of shared beginnings, with totals for the part below every node.

A node is a distinct sequence of first turns. Its key combines a hash of each turn with the turn's position by exclusive
or, so equal beginnings get equal keys wherever they are computed, and a node's parent is its key without the last turn.

Totals go up by time-forward processing: nodes are sorted with the deepest first, and each sends its total to its parent
through a priority queue that spills to disk, so a node meets all its children's totals when its turn comes. Large subtrees are
divided: nodes below which few conversations lie form shards, processed side by side; their roots' totals then go
up through the nodes above them in the same way.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.common import ordered_number
from wardline.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
TURNS_TOGETHER = 12  # as a power of two: turns of one conversation that are sorted together
IDS_TOGETHER = 16  # as a power of two: ids that one row may list
SHARDS = 1024  # a node with more than this part of all conversations lies above the shards; the root always does
QUEUE_ROWS = 200_000  # messages in memory

NODE = "a long, b long, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def number_turns(conversations: DataFrame) -> DataFrame:
    """Every turn's ``depth`` from 1 in its conversation, with a digest ``content`` of role and text, and its ``words``.

    Turns are ordered by ``turn``, null first, and equal ones by their digest. A null role or text reads as empty. Rows
    without ``conv_id`` are left out. Texts are not shuffled, and a conversation of any length is spread over tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return ordered_number(turns, ["conv_id"], ["turn", "content"], out="depth").select(
        "conv_id", F.col("depth").cast("int").alias("depth"), "content", "words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key (a, b) of the sequence that ends with it and the key (pa, pb) of the one before."""
    hashed = turns.select("conv_id", "depth", "words", F.shiftright("depth", TURNS_TOGETHER).alias("part"),
                          *[F.xxhash64(F.lit(seed), "content", "depth").alias(name) for seed, name in ((1, "ha"), (2, "hb"))])
    within = Window.partitionBy("conv_id", "part").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = hashed.groupBy("conv_id", "part").agg(F.bit_xor("ha").alias("ca"), F.bit_xor("hb").alias("cb")).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("ca", "cb")])
    keyed = hashed.withColumns({"a": F.bit_xor("ha").over(within), "b": F.bit_xor("hb").over(within)}).join(
        carried, ["conv_id", "part"])
    a, b = F.col("a").bitwiseXOR(F.col("ca")), F.col("b").bitwiseXOR(F.col("cb"))
    return keyed.select("conv_id", "depth", "words", a.alias("a"), b.alias("b"),
                        a.bitwiseXOR(F.col("ha")).alias("pa"), b.bitwiseXOR(F.col("hb")).alias("pb"))


class SpillingQueue:
    """A priority queue that keeps a bounded number of entries in memory and the rest in sorted runs on disk."""

    def __init__(self, limit: int):
        self.limit = limit
        self.near: list[tuple] = []
        self.runs: list[tuple] = []  # (first entry, number of the run), a heap
        self.files: list = []

    def push(self, entry: tuple) -> None:
        heappush(self.near, entry)
        if len(self.near) > self.limit:
            file = TemporaryFile()
            for held in sorted(self.near):
                pickle.dump(held, file)
            file.seek(0)
            self.near = []
            self.files.append(file)
            self._advance(len(self.files) - 1)

    def _advance(self, run: int) -> None:
        try:
            heappush(self.runs, (pickle.load(self.files[run]), run))
        except EOFError:
            self.files[run].close()

    def first(self) -> tuple | None:
        return min(self.near[:1] + [entry for entry, _ in self.runs[:1]], default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.near or self.runs[0][0] < self.near[0]):
            entry, run = heappop(self.runs)
            self._advance(run)
            return entry
        return heappop(self.near)


def pass_totals(batches: Iterator[pa.RecordBatch], limit: int = QUEUE_ROWS) -> Iterator[pa.RecordBatch]:
    """Send every node's totals to its parent, deepest nodes first, and return each node with its parent's ``conv_id``.

    Nodes come sorted by shard (sa, sb), falling depth and key. Those whose parent lies in no row of their shard
    are marked ``top`` and return without it. What a node has from elsewhere already stands in its totals.
    """
    names = [field.split()[0] for field in NODE.split(", ")]
    queue = SpillingQueue(limit)
    done: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        fields = [*names, "pa", "pb", "parent_conv_id"]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if f == "depth" else pa.int64()) for f, c in zip(fields, columns, strict=True)], fields)

    for rows in batches:
        for row in zip(*(rows.column(c).to_pylist() for c in ("sa", "sb", *names, "pa", "pb", "top")), strict=True):
            sa, sb, a, b, depth, conv, convs, children, leaves, saved, pa_, pb_, top = row
            place = (sa, sb, -depth, a, b)
            while (sent := queue.first()) and sent[:5] == place:
                child = queue.pop()[5:]
                children, leaves, saved = children + 1, leaves + child[6], saved + child[7]
                done.append((*child, a, b, conv))
            node = (a, b, depth, conv, convs, children, leaves if children else 1, saved)
            if top:
                done.append((*node, pa_, pb_, None))
            else:
                queue.push((sa, sb, 1 - depth, pa_, pb_, *node))
            if len(done) >= 10_000:
                yield batch()
                done.clear()
    if done:
        yield batch()


def _totals(nodes: DataFrame) -> DataFrame:
    """``pass_totals`` over whole shards; a shard is never split."""
    return nodes.select("sa", "sb", *[field.split()[0] for field in NODE.split(", ")], "pa", "pb", "top").sortWithinPartitions(
        "sa", "sb", F.desc("depth"), "a", "b").mapInArrow(pass_totals, f"{NODE}, pa long, pb long, parent_conv_id long")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids ``conv_id``, ascending and joined by commas.

    Ids are first joined in ranges, so many conversations with one end are sorted by many tasks, and the digest
    reads their pieces one after another.
    """
    pieces = ends.groupBy("a", "b", F.shiftright("conv_id", IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for rows in batches:
            found = []
            for a, b, ids in zip(*(rows.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = (a, b), sha256(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids").mapInArrow(
        run, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversations' beginnings, one row a node, the textless root included.

    ``turns`` has ``conv_id``, ``depth`` (gapless from 1), ``content`` and ``words``, as ``number_turns`` gives them;
    ``conversations`` has every ``conv_id``, also of those without turns. Returns ``conv_id`` (the lowest of the conversations that begin
    so, the node's members), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    from here down), ``saved_tokens`` (words that need no second reading if each shared beginning is read once, from here
    down) and ``ends_sha256`` (of the members that end here). No conversations give no rows.
    """
    checkpoint_dir(turns.sparkSession)
    members = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    steps = _prefixes(turns).checkpoint()
    zero = F.lit(0).cast("long")
    root = members.groupBy().agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
    below = steps.groupBy("a", "b", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("pa").alias("pa"), F.min("pb").alias("pb"),
        F.min("words").alias("words"))
    nodes = below.unionByName(root.select("*", *[zero.alias(c) for c in ("a", "b", "pa", "pb", "words")], F.lit(0).alias("depth"))).select(
        "a", "b", "depth", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "pa", "pb").checkpoint()

    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    shared = F.col("n_convs") * SHARDS > total
    high, low = nodes.filter(shared), nodes.filter(~shared)
    # A node's lowest member leads from the root to it, and the first low node on that way is the root of its shard.
    shard = steps.join(high.select("a", "b"), ["a", "b"], "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("depth", F.col("a").alias("sa"), F.col("b").alias("sb"))).alias("shard"))
    lower = _totals(low.join(shard, "conv_id").select("*", "shard.sa", "shard.sb", (
        F.col("depth") == F.col("shard.depth")).alias("top")).repartition("sa", "sb")).checkpoint()
    sent = lower.filter("parent_conv_id is null").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count(F.lit(1)).alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
    met = high.join(sent, ["a", "b"], "left").fillna(0, ["more_children", "more_leaves", "more_tokens"]).select(
        "a", "b", "depth", "conv_id", "n_convs", F.col("more_children").alias("n_children"), F.col("more_leaves").alias("n_leaves"),
        (F.col("saved_tokens") + F.col("more_tokens")).alias("saved_tokens"), "pa", "pb", zero.alias("sa"), zero.alias("sb"),
        (F.col("depth") == 0).alias("top"))
    upper = _totals(met.repartition(1))

    above = high.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("above"))
    hanging = lower.join(above, ["pa", "pb"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = members.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("last.a", zero).alias("a"), F.coalesce("last.b", zero).alias("b"))
    return hanging.select(upper.columns).unionByName(upper).join(_digests(ends), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
