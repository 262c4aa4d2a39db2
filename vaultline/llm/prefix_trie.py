"""Statistics of a trie of conversations that share their first turns.

Each distinct sequence of first turns is a node. Nodes are known by a 128-bit digest of their
turns, which runs along each conversation, and are dealt to shards by subtree. A shard gives every
digest its own slot with a minimal perfect hash, holds counts in flat arrays by slot, and adds
them up from the deepest nodes to the highest through an array of parent slots.

A subtree with more than a set number of conversations is split: its nodes above the limit, few by
then, are worked out last, from the totals of the subtrees below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.steps import stored

KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
EMPTY_LIST = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys, given as two arrays of 64 bits.

    A key that lands alone in a table of twice as many places gets the next free slot there; the
    others go on to the next, smaller table. Looked-up keys are compared with the slot's own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        left = np.arange(len(a))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.empty(len(a), np.int64)
        used = 0
        while len(left):
            place = self._place(a[left], b[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            slot = used + np.cumsum(alone) - 1
            self.levels.append((alone, slot))
            placed = alone[place]
            self.slots[left[placed]] = slot[place[placed]]
            used, left = used + int(alone.sum()), left[~placed]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[self.slots], self.b[self.slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (a.view(np.uint64) + np.uint64(level) * b.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where the table does not hold it."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._place(a[left], b[left], level, len(alone))
            hit = alone[place]
            found[left[hit]] = slot[place[hit]]
            left = left[~hit]
        held = found >= 0
        held[held] = (self.a[found[held]] == a[held]) & (self.b[found[held]] == b[held])
        return np.where(held, found, -1)


def subtree_totals(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Children, leaves and saved bytes of each node, and the conversation of its parent.

    ``below_children``, ``below_leaves`` and ``below_saved`` are what subtrees outside these nodes
    add to them. ``parent_conv`` is -1 where the parent is not among the nodes.
    """
    table = SlotTable(nodes["key_a"], nodes["key_b"])
    at = table.slots
    parent = table.find(nodes["parent_a"], nodes["parent_b"])
    up = np.empty_like(parent)
    up[at] = parent
    fields = {}
    for name in ("conv", "depth", "n_convs", "last_bytes", "below_children", "below_leaves", "below_saved"):
        fields[name] = np.empty(len(at), np.int64)
        fields[name][at] = nodes[name]
    children = fields["below_children"] + np.bincount(up[up >= 0], minlength=len(up))
    leaves = fields["below_leaves"] + (children == 0)
    saved = fields["below_saved"] + (fields["n_convs"] - 1) * fields["last_bytes"]
    # Below a node of one conversation there is one leaf and nothing is saved: only shared nodes,
    # and the first of one conversation under them, are added up.
    shared = fields["n_convs"] > 1
    leaves[~shared] = 1
    adds = np.flatnonzero((up >= 0) & shared[up])
    adds = adds[np.argsort(-fields["depth"][adds], kind="stable")]
    for level in np.split(adds, np.flatnonzero(np.diff(fields["depth"][adds])) + 1):
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    conv = np.where(up >= 0, fields["conv"][up], -1)
    return {"n_children": children[at], "n_leaves": leaves[at], "saved_bytes": saved[at], "parent_conv": conv[at], "inside": (up >= 0)[at]}


NODE_FIELDS = [*KEY, *PARENT, "conv", "depth", "n_convs", "last_bytes", "below_children", "below_leaves", "below_saved"]
TOTALS = "key_a long, key_b long, parent_a long, parent_b long, conv long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long, parent_conv long"


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition, which holds whole subtrees, with their totals."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    nodes = {name: table[name].to_numpy() for name in NODE_FIELDS}
    found = subtree_totals(nodes)
    columns = [pa.array(nodes[n]) for n in [*KEY, *PARENT, "conv", "depth", "n_convs"]]
    columns += [pa.array(found[n]) for n in ("n_children", "n_leaves", "saved_bytes")]
    columns.append(pa.array(found["parent_conv"], mask=~found["inside"]))
    names = [part.split()[0] for part in TOTALS.split(", ")]
    yield from pa.Table.from_arrays(columns, names).to_batches(max_chunksize=100_000)


def prefixes(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation and number of first turns, with the digest of those turns.

    ``conv, depth, key_a, key_b, parent_a, parent_b, last_bytes, ends``. Only hashes of the turns
    are shuffled, never their text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        F.col(id_column).cast("long").alias("conv"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("last_bytes"),
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumns({"depth": F.row_number().over(order).cast("long"), "ends": F.lead("a").over(order).isNull()})
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("b", "depth")})
    # Each turn's hash covers its place, so their exclusive or stands for the whole sequence.
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumns({"key_a": F.bit_xor("a").over(running), "key_b": F.bit_xor("b").over(running)})
    return keyed.select(
        "conv",
        "depth",
        *KEY,
        F.col("key_a").bitwiseXOR(F.col("a")).alias("parent_a"),
        F.col("key_b").bitwiseXOR(F.col("b")).alias("parent_b"),
        "last_bytes",
        "ends",
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", split_above: int = 100_000
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    Nodes: ``key_a, key_b, conv, depth, parent_conv, n_convs, n_children, n_leaves, saved_bytes``.
    ``conv`` is the smallest id among the node's conversations, so ``conv`` and ``depth`` name a
    node. ``n_leaves`` counts childless nodes in its subtree. ``saved_bytes`` is what storing each
    last turn of the subtree once instead of per conversation saves. The root has depth 0 and no
    parent. Ends: ``key_a, key_b, conv``.

    ``turns`` has an integer id and ``turn`` (NULLs first), ``role`` and ``text`` (NULL counts as
    empty). Turns of equal number are taken in a fixed order. ``conversations`` lists the ids of
    all conversations, those without turns included; by default, those that have turns. Other
    columns play no part. Without any conversation there is no node.
    """
    rows = stored(prefixes(turns, id_column), "prefixes")
    ids = (turns if conversations is None else conversations).select(F.col(id_column).cast("long").alias("conv")).distinct()
    ids = stored(ids, "conversation-ids")
    total = ids.count()
    limit = max(1, min(split_above, total // 200))

    # Nodes above the limit: at most one per limit of conversations at each depth.
    members = [F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")]
    node = [*members, *(F.any_value(c).alias(c) for c in ("depth", *PARENT, "last_bytes"))]
    top = stored(rows.groupBy(*KEY).agg(*node).filter(F.col("n_convs") > limit), "top-nodes")

    # The others are dealt by the first node on their path that is not above the limit.
    above = top.select(*KEY, F.lit(True).alias("above"))
    path = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = rows.join(above, KEY, "left").withColumns(
        {f"branch_{k[-1]}": F.first(F.when(F.col("above").isNull(), F.col(k)), ignorenulls=True).over(path) for k in KEY}
    )
    below = below.filter(F.col("above").isNull()).repartition("branch_a", "branch_b")
    none = {f"below_{c}": F.lit(0).cast("long") for c in ("children", "leaves", "saved")}
    nodes = below.groupBy("branch_a", "branch_b", *KEY).agg(*node).withColumns(none).select(*NODE_FIELDS)
    lower = stored(nodes.mapInArrow(_totals, TOTALS), "lower-nodes")

    added = lower.filter(F.col("parent_conv").isNull()).groupBy(*PARENT).agg(
        F.count(F.lit(1)).alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_bytes").alias("below_saved")
    )
    zero = F.lit(0).cast("long")
    # No node has the root's parent key: it would have to be a digest of no turns but one.
    root = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")).filter("n_convs > 0")
    root = root.select(*(zero.alias(k) for k in KEY), zero.alias("parent_a"), F.lit(1).cast("long").alias("parent_b"), "conv", zero.alias("depth"), "n_convs", zero.alias("last_bytes"))
    upper = top.select(*root.columns).unionByName(root).join(added.withColumnsRenamed(dict(zip(PARENT, KEY, strict=True))), KEY, "left")
    upper = upper.na.fill(0, list(none)).select(*NODE_FIELDS).repartition(1).mapInArrow(_totals, TOTALS)
    upper = stored(upper, "upper-nodes")

    branches = lower.filter(F.col("parent_conv").isNull()).drop("parent_conv")
    owners = upper.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv").alias("parent_conv"))
    found = lower.filter(F.col("parent_conv").isNotNull()).unionByName(upper).unionByName(branches.join(owners, PARENT))
    last = rows.filter("ends").select(*KEY, "conv")
    empty = ids.join(last.select("conv"), "conv", "left_anti").select(*(zero.alias(k) for k in KEY), "conv")
    return found.drop(*PARENT), last.unionByName(empty)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas: ``key_a, key_b, ends_sha256``.

    The ids are read as a stream in order, however many end at one node.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            a, b, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero((np.diff(a, prepend=a[:1]) != 0) | (np.diff(b, prepend=b[:1]) != 0)).tolist()
            for start, end in zip([0, *starts], [*starts, len(a)], strict=True):
                if start == end:
                    continue
                text = ",".join(map(str, ids[start:end].tolist()))
                if key == (a[start], b[start]):
                    text = "," + text
                else:
                    if key:
                        found.append((*key, digest.hexdigest()))
                    key, digest = (a[start], b[start]), hashlib.sha256()
                digest.update(text.encode())
            yield _digest_rows(found)
        if key:
            yield _digest_rows([(*key, digest.hexdigest())])

    ordered = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv")
    return ordered.mapInArrow(digests, "key_a long, key_b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], [*KEY, "ends_sha256"])


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", split_above: int = 100_000) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the ids that end at each."""
    nodes, ends = prefix_trie(turns, conversations, id_column, split_above)
    return nodes.join(end_digests(ends), KEY, "left").na.fill({"ends_sha256": EMPTY_LIST}).drop(*KEY)
