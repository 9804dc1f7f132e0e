"""The tree of conversation beginnings: which turns many conversations share, and what storing them once saves.

A node is a distinct sequence of first turns.  Its digest joins the hashes of its
turns at their positions, so a running aggregate gives every prefix of a
conversation, and nodes are counted by grouping.

Totals over subtrees need parents and children together.  The nodes that more
than about the square root of all turns pass through form the top of the tree;
there are at most about as many of them.  Every subtree below the top is no
larger than that bound times the length of its conversations, and many of them
make a shard.  One task puts the nodes of a shard into numbered slots by a
minimal perfect hash (:class:`NodeTable`) and adds children to parents from the
deepest ones up.  The top is then added up in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import scramble
from ledgerline.workspace import materialize

# Nodes of a task, about 100 bytes each.
SHARD_NODES = 500_000

# Small collections have no busier nodes than this in the top, but for the root.
LEAST_BUSY = 1000

# Conversation ids are written out for the digest of a node's ends by this many bits.
ID_BITS = 12

_SUMS = ("n_children", "n_leaves", "saved_tokens")


class NodeTable:
    """Slots 0 to n - 1 for n different 128-bit digests.

    Each level hashes the digests that are left into a row of places.  Those
    alone in their place have found their slot, the others go on.  The digest
    stored at a slot tells whether a key that is looked up is really there.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels, left, placed = [], keys, 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, placed + np.cumsum(alone) - 1, -1))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.keys = keys
        self.keys = keys[np.argsort(self._slots(keys))]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(keys[:, 0] ^ scramble(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, places in enumerate(self.levels):
            slots[left] = places[self._places(keys[left], level, len(places))]
            left = left[slots[left] < 0]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those that aren't in the table."""
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(1), slots, -1) if len(self.keys) else slots


def _added_up(rows: pa.Table) -> pa.Table:
    """Nodes with the sums over their subtrees; starts from the sums that a row brings along."""
    column = lambda name: rows[name].to_numpy()
    digests = lambda one, two: np.stack([column(one), column(two)], 1).view(np.uint64)
    keys = digests("one", "two")
    table = NodeTable(keys)
    order = np.argsort(table.slots(keys))
    parents = table.slots(digests("above_one", "above_two"))[order]
    parents[column("depth")[order] == 0] = -1
    children, leaves, saved = (column(name)[order].copy() for name in _SUMS)
    below = np.flatnonzero(parents >= 0)
    np.add.at(children, parents[below], 1)
    leaves += children == 0
    saved += (column("n_convs")[order] - 1) * column("n_chars")[order]
    depths = column("depth")[order][below]
    deepest_first = below[np.argsort(-depths, kind="stable")]
    for level in np.split(deepest_first, np.flatnonzero(np.diff(-np.sort(-depths))) + 1):
        for sums in (leaves, saved):
            np.add.at(sums, parents[level], sums[level])
    smallest = column("conv_id")[order]
    outer = rows["parent_conv_id"].take(pa.array(order))
    inner = pa.array(smallest[parents] if len(parents) else smallest, mask=parents < 0)
    rows = rows.take(pa.array(order))
    for name, values in zip((*_SUMS, "parent_conv_id"), (children, leaves, saved, pa.compute.coalesce(inner, outer)), strict=True):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.chunked_array([values]) if isinstance(values, np.ndarray) else values)
    return rows


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("place"),
        "turn",
        F.xxhash64(role, text).alias("first_hash"),
        F.xxhash64(F.lit("second"), text, role).alias("second_hash"),
        F.length(text).cast("long").alias("n_chars"),
    )
    zero = F.lit(0).cast("long")
    starts = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("place"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"),
        zero.alias("first_hash"), zero.alias("second_hash"), zero.alias("n_chars"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("place", "turn", "first_hash", "second_hash")
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = said.union(starts.filter("conv_id is not null").distinct()).withColumns(
        {"depth": (F.row_number().over(in_order) - 1).cast("long"), "is_end": F.lead("place").over(in_order).isNull()}
    )
    here = lambda name: F.when(F.col("depth") == 0, zero).otherwise(F.xxhash64(name, "depth"))
    placed = numbered.withColumns({"first_hash": here("first_hash"), "second_hash": here("second_hash")})
    digests = placed.withColumns({"one": F.bit_xor("first_hash").over(up_to_here), "two": F.bit_xor("second_hash").over(up_to_here)})
    above = {"above_one": F.col("one").bitwiseXOR(F.col("first_hash")), "above_two": F.col("two").bitwiseXOR(F.col("second_hash"))}
    return digests.withColumns(above).select("conv_id", "depth", "one", "two", *above, "n_chars", "is_end")


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Stretches of ids are written out first, so a node where very many
    conversations end passes few rows through the task that hashes them.
    """
    stretch = F.shiftright("conv_id", ID_BITS).alias("stretch")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    written = paths.filter("is_end").groupBy("one", "two", stretch).agg(ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (one, two) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (one, two), hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * 3
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["one", "two", "ends_sha256"])

    in_order = written.repartition("one", "two").sortWithinPartitions("one", "two", "stretch")
    return in_order.select("one", "two", "ids").mapInArrow(digest, "one long, two long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; those with the same number by a
    hash of their content.  Null roles and texts are empty, rows without
    ``conv_id`` are left out, repeated rows are repeated turns.
    ``conversations`` lists the ids of all conversations when some have no turn.

    A node has ``depth`` turns and its ``conv_id`` is the smallest conversation
    that begins with them, ``parent_conv_id`` that of the node one turn shorter
    (null for the root).  ``n_convs`` conversations begin with it, it has
    ``n_children``, and ``n_leaves`` nodes of its subtree have none.
    ``saved_tokens`` sums over its subtree the characters of a node's last text
    for each conversation after the first.  ``ends_sha256`` names the
    conversations that end there.  Without conversations there are no nodes.
    """
    paths = materialize(_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    same = [F.min(name).alias(name) for name in ("conv_id", "depth", "above_one", "above_two", "n_chars")]
    no_sums = {name: F.lit(0).cast("long") for name in _SUMS}
    nodes = materialize(paths.groupBy("one", "two").agg(F.count("*").alias("n_convs"), *same).withColumns(no_sums), "prefix-nodes")
    busy = max(LEAST_BUSY, math.isqrt(paths.count()))
    is_top = (F.col("n_convs") > busy) | (F.col("depth") == 0)
    # Each node of the top but the root stands for more than ``busy`` rows of ``paths``: they are few enough to broadcast.
    top = materialize(nodes.filter(is_top), "top-nodes")
    top_keys = top.select(F.col("one").alias("above_one"), F.col("two").alias("above_two"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.filter(~is_top).join(F.broadcast(top_keys), ["above_one", "above_two"], "left")
    # A conversation leaves the top at one node at most, which names the subtree of all its further nodes.
    leaving = paths.filter("depth > 0").join(F.broadcast(top.select("one", "two")), ["one", "two"], "left_anti")
    leaving = leaving.join(F.broadcast(top_keys.drop("parent_conv_id")), ["above_one", "above_two"], "left_semi")
    shards = max(1, -(-nodes.count() // SHARD_NODES))
    subtrees = leaving.select("conv_id", F.pmod(F.xxhash64("one", "two"), F.lit(max(shards, 12))).alias("shard"))
    sharded = below.join(subtrees, "conv_id")
    columns = ["one", "two", "above_one", "above_two", "depth", "conv_id", "parent_conv_id", "n_convs", "n_chars", *_SUMS]
    schema = ", ".join(f"{name} long" for name in columns)
    subtree_sums = materialize(sharded.select("shard", *columns).groupBy("shard").applyInArrow(lambda t: _added_up(t.select(columns)), schema), "subtree-sums")
    roots = subtree_sums.join(F.broadcast(top_keys.drop("parent_conv_id")), ["above_one", "above_two"], "left_semi")
    brought = roots.groupBy(F.col("above_one").alias("one"), F.col("above_two").alias("two")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    with_sums = top.drop(*_SUMS).join(brought, ["one", "two"], "left").fillna(0, list(_SUMS))
    top_sums = with_sums.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)
    top_sums = top_sums.groupBy(F.lit(0).alias("all")).applyInArrow(lambda t: _added_up(t.select(columns)), schema)
    result = subtree_sums.union(top_sums).join(_end_digests(paths), ["one", "two"], "left")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS, F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
