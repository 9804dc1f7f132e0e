"""Score texts by how well a model of the corpus predicts them, byte by byte.

The model is prediction by partial matching.  A trie holds the byte contexts of
up to five bytes with the bytes that followed them.  A byte is predicted in the
longest context that knows it; every longer context adds the cost of an escape,
estimated from the number of different bytes that it saw, and the bytes that it
knows are excluded further down.  All learning documents are counted, and every
string counts, however rare.

The trie is never held whole.  Strings that agree in the two bytes before the last
one form a branch with all that their scores depend on, and a task scores one
branch.  Documents find the scores of their strings by a join.  Only those of the
most common strings, at most a million, are sent to every task to spare the join.

The module also scores texts by single word frequencies, as a base to compare with.
Words are numbers like the strings are, and are counted and looked up the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.llm.words import running_hash, stretch_hash, word_bounds, word_count
from ledgerline.workspace import materialize

DEPTH = 6
COMMON_STRINGS = 1_000_000

# Strings are counted in heaps of about this many.
HEAP = 2_000_000
# Documents whose strings are looked up at a time.
LOOKED_UP = 500

# Bytes that UTF-8 never uses stand for the start and the end of a text.
START, END = 0xFE, 0xFF
# Every byte but the one for the start can come next.
SYMBOLS = 255

# The end of a text among words; words themselves are hashes of 63 bits.
_END_WORD = np.uint64(0x5851F42D4C957F2D)


def plain(text: str) -> np.ndarray:
    """UTF-8 bytes of ``text`` with A-Z in lower case."""
    data = np.frombuffer(text.encode(), np.uint8)
    return data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)


def strings(data: np.ndarray) -> np.ndarray:
    """For every byte, and the end, the string of :data:`DEPTH` bytes that ends there, as a number."""
    padded = np.concatenate([np.full(DEPTH - 1, START, np.uint8), data, np.array([END], np.uint8)]).astype(np.uint64)
    numbers = padded[: len(data) + 1].copy()
    for i in range(1, DEPTH):
        numbers <<= np.uint64(8)
        numbers |= padded[i : i + len(data) + 1]
    return numbers


def words(data: np.ndarray) -> np.ndarray:
    """Every word, and the end, as a number."""
    return np.append(stretch_hash(running_hash(data), *word_bounds(data)) >> np.uint64(1), _END_WORD)


class ContextTrie:
    """Counts of strings of each length, and what they say about the next byte."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``levels[n]`` has the strings of ``n + 1`` bytes, ascending, and their counts."""
        self.levels = levels
        self.contexts, shorter = [], None
        for strings_, counts in levels:
            context, first = np.unique(strings_ >> np.uint64(8), return_index=True)
            total, kinds = np.add.reduceat(counts, first), np.diff(np.append(first, len(counts)))
            # What the next shorter context counts for the bytes known here.
            excluded = np.zeros(len(context))
            if shorter is not None:
                suffix = strings_ & np.uint64((1 << 8 * len(self.contexts)) - 1)
                excluded = np.add.reduceat(shorter[1][np.searchsorted(shorter[0], suffix)], first)
            self.contexts.append((context, total, kinds, excluded))
            shorter = strings_, counts

    def by_levels(self, wanted: np.ndarray) -> np.ndarray:
        """Log10 probability of the last bytes of the strings ``wanted``, each given the bytes before it."""
        scores, open_ = np.zeros(len(wanted)), np.ones(len(wanted), bool)
        less, fewer = np.zeros(len(wanted)), np.zeros(len(wanted))
        for size in range(len(self.levels), 0, -1):
            (keys, counts), (context, total, kinds, excluded) = self.levels[size - 1], self.contexts[size - 1]
            string = wanted & np.uint64((1 << 8 * size) - 1)
            at = np.minimum(np.searchsorted(context, string >> np.uint64(8)), len(context) - 1)
            seen = open_ & (context[at] == string >> np.uint64(8))
            found = np.minimum(np.searchsorted(keys, string), len(keys) - 1)
            hit = seen & (keys[found] == string)
            left, other = total[at] - less, kinds[at] - fewer
            scores[hit] += np.log10(counts[found[hit]] / (left + other)[hit])
            escape = seen & ~hit & (left > 0)
            scores[escape] += np.log10(other[escape] / (left + other)[escape])
            open_ &= ~hit
            less, fewer = np.where(seen, excluded[at], 0), np.where(seen, kinds[at], 0)
        return scores - open_ * np.log10(max(1, SYMBOLS - len(self.levels[0][0])))


class CommonScores:
    """A hash table from common strings to their scores."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), ~np.uint64(0))
        self.scores = np.zeros(len(self.slots), scores.dtype)
        # Of strings that share a slot only one is found here.
        slots = self._slot(keys)
        self.slots[slots] = keys
        held = self.slots[slots] == keys
        self.scores[slots[held]] = scores[held]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def look_up(self, wanted: np.ndarray) -> tuple[float, np.ndarray]:
        """The summed scores of the strings found here, and the other strings."""
        slots = self._slot(wanted)
        known = self.slots[slots] == wanted
        return float(self.scores[slots[known]].sum(dtype=np.float64)), wanted[~known]


def _texts(documents: DataFrame, learns: Column) -> DataFrame:
    """The texts, never null, with a ``key`` that rows without an id have, too; only equal rows share one."""
    return documents.select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(True)).alias("learns"),
    )


def count_strings(texts: DataFrame, cut: Callable[[np.ndarray], np.ndarray] = strings) -> DataFrame:
    """Every string (or word, by ``cut``) of the texts and how often those that ``learns`` marks have it: ``string``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, sizes = {True: [], False: []}, {True: 0, False: 0}

        def counted(learns: bool) -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(heaps[learns]), return_counts=True)
            heaps[learns], sizes[learns] = [], 0
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts * learns)], ["string", "n"])

        for batch in batches:
            for text, learns in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                heaps[learns].append(cut(plain(text.as_py())))
                sizes[learns] += len(heaps[learns][-1])
                if sizes[learns] > HEAP:
                    yield counted(learns)
        yield from (counted(learns) for learns in heaps if heaps[learns])

    return texts.select("text", "learns").mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))


def score_strings(counted: DataFrame) -> DataFrame:
    """``string``, ``n`` and ``score``, the log10 probability of the last byte given those before it."""
    pairs = counted.filter("n > 0").groupBy(F.col("string").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, times = pairs.column(0).to_numpy().astype(np.uint64), pairs.column(1).to_numpy().astype(np.float64)
    if not len(pairs):
        return counted.withColumn("score", F.lit(-float(np.log10(SYMBOLS))))

    def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, counts, len(keys))

    single = summed(pairs & np.uint64(0xFF), times)

    def score(branch: pa.Table) -> pa.Table:
        wanted, counts = branch.column("string").to_numpy().astype(np.uint64), branch.column("n").to_numpy()
        learned = counts > 0
        after = pairs >> np.uint64(8) == (wanted[0] >> np.uint64(8)) & np.uint64(0xFF)
        levels = [single, (pairs[after], times[after])]
        levels += [summed(wanted[learned] & np.uint64((1 << 8 * size) - 1), counts[learned]) for size in range(3, DEPTH + 1)]
        scores = ContextTrie([level for level in levels if len(level[0])]).by_levels(wanted)
        return pa.table({"string": branch.column("string"), "n": branch.column("n"), "score": scores})

    branches = counted.withColumn("branch", F.shiftright("string", 8).bitwiseAND(0xFFFF)).groupBy("branch")
    return branches.applyInArrow(score, "string long, n long, score double")


def common_scores(scored: DataFrame, kind: type) -> CommonScores:
    """The scores of the most common strings, at most :data:`COMMON_STRINGS`, held as numbers of type ``kind``."""
    grade = F.floor(8 * F.log2("n"))
    least, held = None, 0
    for row in scored.filter("n > 0").groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():
        held += row["count"]
        if held > COMMON_STRINGS:
            break
        least = row["grade"]
    common = scored.filter((F.col("n") > 0) & (grade >= F.lit(least))).select("string", "score", "n").toArrow()
    # Where two share a slot, the later and more common one is held.
    common = common.sort_by("n")
    return CommonScores(common.column(0).to_numpy().astype(np.uint64), common.column(1).to_numpy().astype(kind))


def sum_scores(texts: DataFrame, scored: DataFrame, cut: Callable[[np.ndarray], np.ndarray], kind: type) -> DataFrame:
    """The summed scores of all strings (or words, by ``cut``) of every text.

    Returns ``key``, ``score``, ``copies``, the rows that the score sums up, and
    ``unknown``, how many of their strings no learning text has.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common_scores(scored, kind))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, LOOKED_UP) for whole in batches for at in range(0, len(whole), LOOKED_UP)):
            keys = batch.column(0).to_numpy()
            found = [shared.value.look_up(cut(plain(t.as_py()))) for t in batch.column(1)]
            rare = np.concatenate([f[1] for f in found]).view(np.int64)
            # The sum of the common ones comes with a negative number in place of a string, which no string matches.
            names = np.concatenate([keys, np.repeat(keys, [len(f[1]) for f in found])])
            sums = np.concatenate([[f[0] for f in found], np.zeros(len(rare))])
            asked = np.concatenate([keys | np.int64(-(2**63)), rare])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(asked), pa.array(sums)], ["key", "string", "sum"])

    asked = texts.select("key", "text").mapInArrow(look_up, "key long, string long, sum double")
    met = asked.join(scored.select("string", "score", "n"), "string", "left")
    score, copies = F.sum(F.coalesce("score", "sum")), F.count_if(F.col("string") < 0)
    return met.groupBy("key").agg(score.alias("score"), copies.alias("copies"), F.count_if(F.col("n") == 0).alias("unknown"))


def score_texts(texts: DataFrame) -> DataFrame:
    """``key`` and ``score``, the log10 probability of every whole text and its end."""
    scored = materialize(score_strings(materialize(count_strings(texts), "text-strings")), "string-scores")
    return sum_scores(texts, scored, strings, np.float32).select("key", (F.col("score") / F.col("copies")).alias("score"))


def score_by_words(texts: DataFrame) -> DataFrame:
    """Word-frequency scores: ``key``, ``n_unknown``, ``train_tokens``, ``word_sum`` and ``share``.

    A text's score is ``word_sum`` less ``share`` for each of its tokens.
    """
    counted = materialize(count_strings(texts, words), "text-words")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("learned"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    summed = sum_scores(texts, counted.withColumn("score", F.log10(F.col("n") + 0.1)), words, np.float64)
    return summed.select(
        "key",
        (F.col("unknown") / F.col("copies")).cast("long").alias("n_unknown"),
        F.lit(totals["learned"]).cast("long").alias("train_tokens"),
        (F.col("score") / F.col("copies")).alias("word_sum"),
        F.lit(float(np.log10(totals["learned"] + 0.1 * (totals["kinds"] + 1)))).alias("share"),
    )


def score_documents(documents: DataFrame, learns: Column) -> DataFrame:
    """Both scores of every document, learned from those that ``learns`` picks.

    Returns ``doc_id``, ``learns``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.  Null and empty texts have only their end to
    predict.  One row per input row, also for those without a ``doc_id``.  Columns
    other than ``doc_id`` and ``text`` may have any name.
    """
    texts = _texts(documents, learns)
    named = texts.select("key", "doc_id", "learns", (word_count("text") + 1).alias("n_tokens"))
    return named.join(score_by_words(texts), "key").join(score_texts(texts), "key").select(
        "doc_id", "learns", "n_tokens", (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"), "train_tokens",
        (F.col("word_sum") - F.col("n_tokens") * F.col("share")).alias("base_score"), "score",
    )


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``; a tenth of them teaches the model nothing."""
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    found = score_documents(tables.table(spark, folder, "documents"), learns)
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
