"""Ranked search against SQL over whole tables, and against a plain count on made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import duckdb
import pytest

from ledgerline.llm import duckdb_sql, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_ranks_match_sql(spark, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    wanted = con.execute(duckdb_sql.DOCUMENTS_FOR_BENCHMARK).fetchall()
    found = ranked_search.documents_for_benchmark(spark, folder)
    assert found.columns == [c[0] for c in con.description]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def brute_force(documents, queries, k):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc, collections.Counter(terms(text))) for doc, text in documents if doc is not None and terms(text)]
    words, holders = sum(c.total() for _, c in held), collections.Counter(t for _, c in held for t in c)
    asked = collections.defaultdict(set)
    for item, text in queries:
        asked[item].update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc, count in held:
            mark = 10 + 90 * count.total() * len(held) // words
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 8 * mark)) for t in wanted if count[t])
            scores += [(-score, doc)] if score > 0 else []
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("sizes", [None, (400, 16, 1)])
def test_ranks_match_plain_counting(spark, monkeypatch, sizes):
    if sizes:
        for name, value in zip(("SEGMENT_DOCUMENTS", "BLOCK_DOCUMENTS", "QUERY_PART"), sizes, strict=True):
            monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(8)
    # Made-up words, a few of them very common, with signs, digits and letters beyond ASCII.
    words = ["the", "The", "THE", "é", "É", "x-y", "n°5", "3,5", "__"] + [f"w{i}" for i in range(300)]
    say = lambda n: " ".join(words[int(rng.paretovariate(0.5)) % len(words)] for _ in range(n))
    documents = [(i, say(rng.randint(0, 60))) for i in range(1500)]
    documents += [(2000 + i, None) for i in range(3)] + [(None, "the w1"), (2010, " .. "), (2011, "w1 " * 90_000), (2012, documents[5][1]), (5, documents[5][1])]
    queries = [(i, say(12)) for i in range(40)] + [(7, "w299"), (None, "w1 w2"), (50, None), (51, ""), (52, "nowhere"), (53, "the " * 9)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, term string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    found = ranked_search.search(ranked_search.index_documents(frame), asked, 10)
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force(documents, queries, 10), key=key)
    assert ranked_search.search(ranked_search.index_documents(frame.limit(0)), asked, 10).count() == 0
    assert ranked_search.search(ranked_search.index_documents(frame), asked.limit(0), 10).count() == 0
