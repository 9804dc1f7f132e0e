"""Operations on documents against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language, lines, mixing, near_duplicates, passages, repeats, spans, text_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, `a b` string"


def made_up_documents() -> list[tuple]:
    """Invented texts: nulls, empty ones, copies, shared passages, a long one, and columns with clashing names."""
    rng = random.Random(5)
    words = [a + b for a in "ab cd éf Gh".split() for b in "rs tu vw x, y.".split()]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = say(90)
    texts = [None, "", "  \n\n ", "one", "12 34", say(9000)]
    for i in range(60):
        body = say(rng.randint(1, 150))
        texts.append(f"{say(8)}\n{shared}\n{body}" if i % 7 == 0 else f"{body}\n{say(12)}\n{say(6)}")
    texts += [texts[8], texts[8], texts[9] + " more", "abab " * 200]
    return [(i, t, None if i % 9 == 0 else f"s{i % 4}", 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["grouped", "spread"])
def anchors(request, monkeypatch):
    """Windows meet in groups by their anchor, or, where an anchor is common, one by one."""
    if request.param == "spread":
        monkeypatch.setattr(repeats, "LOOKED_AT", 1.0)
        monkeypatch.setattr(repeats, "COMMON_FRAGMENTS", 4)


def test_passages_match_brute_force(documents, rows, nothing, anchors):
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents).collect()}
    first = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone[i : i + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[doc]["text"], found[doc]["n_words"], found[doc]["n_removed"]) == (kept, len(words), sum(gone))
    assert len(found) == len(rows) and sum(r["n_removed"] for r in found.values()) > 500
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_spans_match_brute_force(documents, rows, nothing, anchors):
    found = {r["doc_id"]: r for r in spans.remove_repeated_spans(documents).collect()}
    data = {doc: (text or "").encode() for doc, text, *_ in rows}
    count = collections.Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    for doc, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(found[doc]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert found[doc]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert spans.remove_repeated_spans(nothing).count() == 0


def test_lines_match_brute_force(spark, nothing):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice("abc") for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(0, 6))) for _ in range(80)]
    rows = [(i, None if i % 17 == 5 else t) for i, t in enumerate(texts)]

    def near(a, b):
        if max(len(a), len(b)) < lines.MIN_WORDS or abs(len(a) - len(b)) > 1:
            return False
        p = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[p + (len(a) >= len(b)) :] == b[p + (len(b) >= len(a)) :]

    seen, expected = {}, {}
    for doc, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            if not line.strip() or not (line in seen or any(near(words, s) for s in seen.values())):
                kept.append(line)
            if line.strip():
                seen.setdefault(line, words)
        expected[doc] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(frame).collect()} == expected
    assert lines.remove_repeated_lines(nothing).columns == nothing.columns
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_near_copies_share_a_group(spark, nothing):
    rng = random.Random(1)
    base = [f"w{rng.randrange(9999)}" for _ in range(300)]
    edited = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 300, 20)]
    other = " ".join(reversed(base))
    texts = [" ".join(base), *edited, " ".join(base), other, None, "", "short"]
    frame = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, name string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(frame).collect()}
    copies = len(edited) + 2
    assert {groups[i + 10] for i in range(copies)} == {10}
    assert all(groups[i] == i for i in range(10 + copies, 10 + len(texts)))
    assert near_duplicates.drop_near_duplicates(frame).count() == len(texts) - copies + 1
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("part", [near_duplicates.PART_SHINGLES, 20_000])
def test_copies_that_are_near_the_original_only_share_its_group(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    rng = random.Random(4)
    base = [f"w{rng.randrange(9999)}" for _ in range(300)]
    texts = []
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(300), 5):
            copy[at] = f"new{i}-{at}"
        texts.append(" ".join(copy))
    texts.insert(150, " ".join(base))
    shingles = [near_duplicates.labelled_shingles(near_duplicates.word_hashes(t)) for t in texts]
    near = {i for i, s in enumerate(shingles) if near_duplicates.similarity(shingles[150], s)}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(frame).collect()}
    assert len(near) > 290 and {groups[i] for i in near} == {min(near)}


def test_mix_reaches_its_targets(documents, rows, nothing):
    found = mixing.draw(documents).collect()
    assert len(found) == len(rows)
    total = sum(r["size"] for r in found)
    by_source = collections.defaultdict(list)
    for r in found:
        by_source[r["source"]].append(r)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        taken = sum(r["size"] * r["copies"] for r in group)
        assert group[0]["target"] <= 3 * group[0]["source_size"] + 1e-6
        assert abs(taken - group[0]["target"]) <= max(r["size"] for r in group) / 2 + 1
        assert all(0 <= r["copies"] <= 3 for r in group)
    assert mixing.mix(documents).count() == sum(r["copies"] for r in found)
    assert mixing.mix(nothing).count() == 0


def test_tokens_match_the_tokenizers_library(documents, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.encode(documents, path).collect():
        expected = tokenizer.encode(rows[r["doc_id"]][1] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (expected, tokenizer.decode(expected, skip_special_tokens=False))
    with open(path, encoding="utf-8") as file:
        codec = bpe.BytePairCodec(json.load(file))
    rng = random.Random(2)
    # Made-up strings with special tokens, contractions, signs and letters that change in lower case.
    for _ in range(3000):
        text = "".join(rng.choice([*"abAetTsS'\".1ß éΣσİ<|> ", "<|endoftext|>", "😀"]) for _ in range(rng.randint(0, 40)))
        assert codec.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    # Every character there is, between letters, also those newer than Python's tables.
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 50):
        text = "".join(f"a{c}b " for c in characters[at : at + 50])
        if at < 0x32000 or at % 5000 == 0:
            assert codec.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert bpe.encode(nothing, path).count() == 0


def test_text_scores(documents, rows, nothing):
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    found = {r["doc_id"]: r for r in text_model.score_documents(documents, learns).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {doc: [*WORD.findall(lower(text)), None] for doc, text, *_ in rows}
    count = collections.Counter(w for doc, words in tokens.items() if zlib.crc32(str(doc).encode()) % 10 for w in words)
    total, kinds = sum(count.values()), len(count)
    for doc, words in tokens.items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert found[doc]["base_score"] == pytest.approx(base) and found[doc]["train_tokens"] == total
        assert (found[doc]["n_tokens"], found[doc]["n_known"]) == (len(words), sum(count[w] > 0 for w in words))
    counted = text_model.count_strings(text_model._texts(documents, F.lit(True)))
    for context in (b"rs ab", b"zzzzz", b"\xfe" * 5):
        before = int.from_bytes(context[-(text_model.DEPTH - 1) :], "big") << 8
        following = counted.sparkSession.createDataFrame([(before | b, 0) for b in range(256) if b != text_model.START], "string long, n long")
        scored = text_model.score_strings(counted.union(following).groupBy("string").agg(F.sum("n").alias("n")))
        assert sum(10 ** r["score"] for r in scored.join(following, "string", "left_semi").collect()) == pytest.approx(1)
    assert text_model.score_documents(nothing, learns).count() == 0


def test_rare_strings_teach_the_text_model(spark, monkeypatch):
    texts = ["ab " * 700_000, *["quixotic zephyr"] * 2, "quixotic zephyr"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for common in (text_model.COMMON_STRINGS, 10):
        monkeypatch.setattr(text_model, "COMMON_STRINGS", common)
        found[common] = {r["doc_id"]: r["score"] for r in text_model.score_documents(frame, F.col("doc_id") < 3).collect()}
    # Strings seen twice in two million are known: after the first letter nearly every one is expected.
    assert found[10][3] > -15
    assert found[10] == pytest.approx(found[text_model.COMMON_STRINGS])


def test_documents_without_an_id_keep_their_own_results(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    shared = say(100)
    texts = [say(20), f"{say(5)} {shared}", f"{shared} {say(30)}", say(3), f"{say(40)} {shared}", None, "same", "same"]
    lacking = {0, 1, 2, 6, 7}
    with_ids = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    without = spark.createDataFrame([(None if i in lacking else i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)

    def results(frame, *columns):
        rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.select("doc_id", *columns).collect()]
        return collections.Counter(r[1:] for r in rows), sum(r[0] is None for r in rows)

    scores = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    for run, columns in (
        (lambda f: text_model.score_documents(f, F.lit(True)), scores),
        (spans.remove_repeated_spans, ("kept", "n_bytes", "n_removed", "n_spans")),
    ):
        expected, found = results(run(with_ids), *columns), results(run(without), *columns)
        assert (found[0], found[1]) == (expected[0], len(lacking))
    # One of the three documents with the shared passage keeps it.
    left = passages.remove_repeated_passages(without).collect()
    assert sorted(r["n_removed"] for r in left) == [0] * 6 + [100, 100]


def test_language_of_held_out_documents(spark, data_dir, documents, nothing):
    frame = language.held_out_languages(spark, os.path.join(data_dir, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = frame.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    unlabelled = language.identify(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {(r["lang_pred"], r["score"]) for r in unlabelled.collect()} == {("und", 0.0)}
    assert language.identify(nothing.withColumn("lang", F.lit("en"))).count() == 0
    assert hashlib.sha256(language.cut(b"x" * 300).tobytes()).digest() == hashlib.sha256((b"x" * 300).ljust(512, b"\0")).digest()


def test_removed_lines_are_counted(spark, tmp_path):
    texts = ["one two", "one two\n", "", "\n\n", "one two\nthree", None, "three\nfour\nfour", "three"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in lines.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert found == {
        0: ("one two", 1, 0), 1: ("", 2, 1), 2: ("", 1, 0), 3: ("\n\n", 3, 0), 4: ("three", 2, 1), 5: (None, None, None), 6: ("four", 3, 2), 7: ("", 1, 1),
    }


def test_documents_that_share_an_id_keep_their_own_results(spark):
    rng = random.Random(9)
    say = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    shared, other = say(100), say(100)
    texts = [(1, f"{shared} {say(9)}"), (2, f"{say(300)} {shared}"), (2, f"{shared} {say(5)}"), (2, "short"), (3, other), (3, other)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in passages.remove_repeated_passages(frame).collect())
    assert found == [(1, 109, 0), (2, 1, 0), (2, 105, 100), (2, 400, 100), (3, 100, 0), (3, 100, 0)]
    cut = sorted((r["doc_id"], r["n_spans"], len(r["kept"])) for r in spans.remove_repeated_spans(frame).collect())
    assert [c[:2] for c in cut] == [(1, 1), (2, 0), (2, 1), (2, 1), (3, 1), (3, 1)] and cut[-1][2] == cut[-2][2] == 0
