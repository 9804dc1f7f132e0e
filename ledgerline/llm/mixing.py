"""Mix documents of many sources so that every source contributes its target share of words.

Each source gets a budget in words.  Documents are drawn by a hash of their id
and text: a source takes every document as many whole times as fits the
budget, and once more those whose hash lies below a threshold.  The threshold
comes from nested histograms: words are summed per source and leading hash
digits, the digit where the running sum crosses the budget is found, and only
that boundary bucket is summed again by its next digits.  Nothing is sorted and
no document moves between tasks until the plain filter at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.llm.words import word_count
from ledgerline.workspace import materialize

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)

# Four digits of 12 bits part about 10**14 documents; equal digits mean equal hashes for practical purposes.
DIGIT_BITS = 12
DIGITS = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words each source should give: one row per source with ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take the weights in turn and share all words by weight.  A source
    gives at most ``max_repeats`` times its own size; what it can't give is
    shared by the others.  That leaves a common rate ``r`` with target
    ``min(max_repeats * source_size, r * weight)``.  Ordering the sources by
    the rate at which each hits its own limit yields ``r`` in one pass.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))))
    weighted = per_source.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rated = weighted.withColumn("rate", left / F.sum("weight").over(onward))
    target = F.least(F.col("most"), F.max("rate").over(everything) * F.col("weight"))
    return rated.select("source", "source_size", target.alias("target"))


def _digit(level: int) -> Column:
    """Digit number ``level`` of the hash, most significant first."""
    return F.shiftrightunsigned(F.col("hash"), 64 - DIGIT_BITS * (level + 1)).bitwiseAND((1 << DIGIT_BITS) - 1)


def _leading(level: int) -> Column:
    """The hash without what follows digit number ``level``."""
    return F.shiftrightunsigned(F.col("hash"), 64 - DIGIT_BITS * (level + 1))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def thresholds(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``repeats``, and the hash ``below`` which one more copy is taken.

    ``sized`` has ``source``, ``size`` and ``hash`` and is read once per digit.
    """
    targets = source_targets(sized, weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        "source", "source_size", "target", repeats.alias("repeats"),
        F.greatest(F.col("target") - repeats * F.col("source_size"), F.lit(0.0)).alias("wanted"),
        F.lit(0).cast("long").alias("below"),
    )
    state = materialize(state, "mixing-budgets")
    for level in range(DIGITS):
        bucket = sized if level == 0 else sized.join(
            state.select("source", "below"), _same_source(sized, state) & (_leading(level - 1) == F.col("below"))
        ).select(sized["source"], "size", "hash")
        histogram = bucket.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        # Digits that fit wholly; the next one is the boundary, refined by the next level.
        sums = histogram.withColumn("running", running)
        joined = state.join(sums, _same_source(state, sums), "left")
        fits = F.col("running") <= F.col("wanted")
        crossed = F.min(F.when(~fits, F.struct("digit", "running", "words")))
        state = joined.groupBy(
            state["source"], "source_size", "target", "repeats", "wanted", "below"
        ).agg(crossed.alias("crossed"))
        spent = F.coalesce(F.col("crossed.running") - F.col("crossed.words"), F.lit(0))
        left = F.col("wanted") - spent
        last = level == DIGITS - 1
        # The last boundary holds one hash: taken when that brings the sum nearer to the budget.
        taken = F.when(left * 2 > F.col("crossed.words"), 1).otherwise(0) if last else F.lit(0)
        # No crossing: the budget covers all of the bucket, so the boundary is its end.
        digit = F.coalesce(F.col("crossed.digit") + taken, F.lit((1 << DIGIT_BITS) - (0 if last else 1)))
        state = materialize(
            state.select(
                "source", "source_size", "target", "repeats", left.alias("wanted"),
                (F.shiftleft("below", DIGIT_BITS) + digit).alias("below"),
            ),
            "mixing-thresholds",
        )
    return state.drop("wanted")


def _document_hash(documents: DataFrame) -> Column:
    return F.xxhash64(documents["doc_id"], documents["text"])


def _copies(max_repeats: int) -> Column:
    """How often a row is taken: the whole repeats of its source, once more below the threshold."""
    once_more = (_leading(DIGITS - 1) < F.col("below")).cast("int")
    return F.least(F.col("repeats").cast("int") + once_more, F.lit(max_repeats))


def draw(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Reads ``doc_id``, ``text`` and ``source``; other columns may have any name.
    One row per input row.  Null texts have size 0.  Null is a source of its
    own.  Copies of one row share a hash, so they are taken or left together.
    An empty table gives an empty result.  A source's taken words differ from
    its target by at most half the size of the document at its threshold.
    """
    sized = materialize(
        documents.select("doc_id", "source", word_count(documents["text"]).alias("size"), _document_hash(documents).alias("hash")),
        "mixing-sizes",
    )
    limits = thresholds(sized, weights, max_repeats)
    return sized.join(limits, _same_source(sized, limits)).select(
        "doc_id", sized["source"], "size", "source_size", "target", _copies(max_repeats).alias("copies")
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed documents: every input row as often as the mix takes it, with all its columns.

    A text without words has size 0 and takes part like any other document of its source.
    """
    hashed = documents.select(F.struct("*").alias("row"), "source", _document_hash(documents).alias("hash"))
    sized = materialize(
        documents.select("source", word_count(documents["text"]).alias("size"), _document_hash(documents).alias("hash")),
        "mixing-sizes",
    )
    limits = thresholds(sized, weights, max_repeats)
    repeated = F.explode(F.array_repeat(F.lit(True), _copies(max_repeats)))
    taken = hashed.join(limits, _same_source(hashed, limits)).select("row", repeated)
    return taken.select("row.*")


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes of every document of ``folder``, beside its source's size and target."""
    drawn = draw(tables.table(spark, folder, "documents"))
    return drawn.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies"
    )
