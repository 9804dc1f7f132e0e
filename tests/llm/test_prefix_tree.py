"""The tree of conversation beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(turns, conversations=()):
    """Rows of the tree for conversations whose turns have different numbers."""
    members, ends, said = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in {*said, *conversations} - {None}:
        path = tuple(t[2:] for t in sorted(said[conv]))
        ends[path].add(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    children = collections.defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = [sums[c] for c in children[path]]
        sums[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    for path, convs in members.items():
        listed = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        yield min(convs), len(path), parent, len(convs), len(children[path]), *sums[path], listed


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("busy", [1000, 5])
def test_tree_matches_plain_dictionary(spark, monkeypatch, busy):
    monkeypatch.setattr(prefix_tree, "LEAST_BUSY", busy)
    monkeypatch.setattr(prefix_tree, "ID_BITS", 3)
    monkeypatch.setattr(prefix_tree, "SHARD_NODES", 40)
    rng = random.Random(7)
    # Made-up chats over few different turns, with nulls, numbers that leave gaps, a long chat and many equal ones.
    say = lambda turn: (rng.choice(["user", None, ""]), rng.choice(["hi", "é😀", "", None, "go on"]) if turn else rng.choice(["hi", "x"]))
    turns = [(c, t * 3 if t else None, *say(t), "x") for c in rng.sample(range(9000), 400) for t in range(rng.randint(1, 6))]
    turns += [(9100 + c, t, "user", f"same {t}", "x") for c in range(300) for t in range(1, 4)]
    turns += [(9600, t, "user", "again", "x") for t in range(1, 700)] + [(None, 1, "user", "nobody", "x")]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, SCHEMA)
    assert ordered(prefix_tree.prefix_nodes(frame).collect()) == ordered(brute_force(turns))
    silent = [9700, 9701, 9100, None]
    everyone = frame.select("conv_id").union(spark.createDataFrame([(i,) for i in silent], "conv_id long"))
    assert ordered(prefix_tree.prefix_nodes(frame, everyone).collect()) == ordered(brute_force(turns, silent))


def test_repeated_and_missing_turns(spark):
    frame = spark.createDataFrame([(1, 0, "a", "b", "x")] * 2 + [(2, 0, "a", "b", "x")], SCHEMA)
    assert [r[:7] for r in ordered(prefix_tree.prefix_nodes(frame).collect())] == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)]
    assert prefix_tree.prefix_nodes(frame.limit(0)).count() == 0


def test_every_digest_has_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 2**64, (30_000, 2), np.uint64)
    keys[::2, 0] = keys[1::2, 0]
    table = prefix_tree.NodeTable(keys[:20_000])
    assert sorted(table.slots(keys[:20_000])) == list(range(20_000))
    assert (table.slots(keys[20_000:]) == -1).all()
