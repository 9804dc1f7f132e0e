"""The index of live digests against plain sets, and the copies it finds against SQL and made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import duckdb_sql, exact_copies


def test_index_behaves_like_a_dictionary():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, (30_000, 4), np.uint64)
    # Every key shares its buckets and its mark with another one.
    keys[::2, :2] = keys[1::2, :2]
    index, known = exact_copies.CuckooIndex(4), {}
    for step in range(60):
        chosen = np.unique(keys[rng.integers(0, len(keys), 1500)], axis=0)
        found = index.find(chosen)
        assert found.tolist() == [known.get(k.tobytes(), -1) for k in chosen]
        new = chosen[found < 0]
        known |= {k.tobytes(): n for k, n in zip(new, index.insert(new).tolist(), strict=True)}
        gone = keys[rng.integers(0, len(keys), 400)]
        index.delete(gone)
        for k in gone:
            known.pop(k.tobytes(), None)
        assert index.live().tolist() == sorted(known.values())
    assert len(index.marks) > 4


def test_copies_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    wanted = con.execute(duckdb_sql.EXACT_COPIES).fetchall()
    found = exact_copies.documents_with_copies(spark, folder)
    assert found.columns == [c[0] for c in con.description]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_odd_rows(spark):
    schema = "digest string, doc_id long, text string, keep_id int"
    texts = [(7, "a b"), (3, "a \t\n b"), (5, "a b "), (9, None), (8, ""), (None, "a b"), (None, "c"), (None, "c"), (4, "d"), (4, "d"), (6, "x" * 300_000)]
    frame = spark.createDataFrame([("made up", i, t, 1) for i, t in texts], schema)
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.group_exact_copies(frame).collect()}
    same = {(7, 3, 3, False), (3, 3, 3, True), (None, 3, 3, False)}
    assert found == same | {(5, 5, 1, True), (9, 8, 2, False), (8, 8, 2, True), (None, None, 2, True), (4, 4, 2, True), (6, 6, 1, True)}
    assert exact_copies.group_exact_copies(frame).count() == len(texts)
    assert exact_copies.group_exact_copies(frame.limit(0)).count() == 0


def test_texts_arrive_and_leave(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "SHARD_TEXTS", 20)
    rng = random.Random(3)
    digest = lambda n: hashlib.sha256(str(n).encode()).digest()
    live, known = None, {}
    for step in range(3):
        arrivals = [(rng.randrange(10_000), rng.choice([1, rng.randrange(900)])) for _ in range(500)]
        gone = [rng.randrange(900) for _ in range(200)] + [1]
        frame = spark.createDataFrame([(i, digest(n)) for i, n in arrivals], "doc_id long, digest binary")
        withdrawn = spark.createDataFrame([(digest(n),) for n in gone], "digest binary")
        live = spark.createDataFrame(exact_copies.update_digests(frame, live, withdrawn).collect(), "digest binary, keep_id long, group_size long")
        known = {n: ids for n, ids in known.items() if n not in gone}
        for i, n in arrivals:
            known.setdefault(n, []).append(i)
        assert {tuple(r) for r in live.select(F.hex("digest"), "keep_id", "group_size").collect()} == {
            (digest(n).hex().upper(), min(ids), len(ids)) for n, ids in known.items()
        }
