"""Each stage of the corpus pipeline on small made-up documents with odd rows and a column of its own."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import bpe

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"


def frame(spark, texts, lang="en", source="web"):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "own") for i, t in enumerate(texts)], SCHEMA)


def run(spark, name, docs):
    left = STAGES[name](spark, docs, "")
    if name != "tokens":
        assert left.schema.simpleString() == docs.schema.simpleString()
    return {r["doc_id"]: r for r in left.collect()}


def test_language_stage_drops_what_no_label_teaches(spark):
    rng = random.Random(1)
    # Two invented languages that share no letter.
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, say("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "vv", "web", 1, "own") for i in range(200)]
    odd = [(200, None, "aa", None, None, None), (201, "", "aa", "web", 0, None), (202, "12 34 !", "vv", "web", 7, None)]
    kept = run(spark, "language", spark.createDataFrame(rows + odd, SCHEMA))
    assert kept.keys() == {r[0] for r in rows} and kept[3]["text"] == rows[3][1]


def test_line_stage_drops_repeated_lines_and_documents_without_any_left(spark):
    kept = run(spark, "lines", frame(spark, ["one two\nthree", "four\none two", "three", None, "", "five"]))
    assert {i: (r["text"], r["n_chars"]) for i, r in kept.items()} == {0: ("one two\nthree", 13), 1: ("four", 4), 5: ("five", 4)}


def test_near_duplicate_stage_keeps_one_document_of_a_group(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(9999)}" for _ in range(300)]
    texts = [" ".join(words), " ".join([*words[:150], "new", *words[151:]]), " ".join(words), " ".join(reversed(words)), "short", None]
    kept = run(spark, "near duplicates", frame(spark, texts))
    assert len(kept.keys() & {0, 1, 2}) == 1 and kept.keys() - {0, 1, 2} == {3, 4, 5}


def test_mixing_stage_follows_the_weights_of_the_sources(spark):
    # Sources of equal size weigh 1, 2 and 3, so they get a sixth, a third and a half of all words.
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.lit("en").alias("lang"),
        F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"), F.lit(23).alias("n_chars"), F.lit("own").alias("score"),
    )
    mixed = {r["source"]: r["count"] for r in STAGES["mixing"](spark, docs, "").groupBy("source").count().collect()}
    assert mixed == pytest.approx({"a": 500, "b": 1000, "c": 1500}, abs=2)


def test_token_stage_encodes_every_document(spark):
    from tokenizers import Tokenizer

    texts = ["Some words, twice: some words.", None, "", "ß é 12"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    found = run(spark, "tokens", frame(spark, texts))
    assert {i: r["ids"] for i, r in found.items()} == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


@pytest.mark.parametrize("name", STAGES)
def test_stages_accept_an_empty_table(spark, name):
    assert not run(spark, name, spark.createDataFrame([], SCHEMA))
