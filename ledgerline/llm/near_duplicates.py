"""Group near-identical documents by ordered min-hashes of their word shingles.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before.  Two documents are near copies when at least 0.8 of
their shingles agree in the same order: the shingles of the best alignment over
all shingles of both.

Candidates share a sketch.  Each sketch hashes all labelled shingles with its
own seed, takes the two with the smallest hashes and keeps them in the order of
the text, so rearranged texts rarely meet.  All texts of a bucket are compared.
Small buckets are written out as pairs.  The texts of a larger one are brought
together and searched group by group: a text is compared only with those that no
group holds yet, so copies of one original cost little more than their number.
Texts that share a sketch and little else cost the square of their number.  A
bucket too large for one task is cut into blocks, and every two blocks meet.
Pairs are verified by an alignment limited to the band that such a similarity
allows; verified links join documents into groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.llm.words import WORD, scramble, word_hashes
from ledgerline.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair at the similarity bound shares one ordered sketch of two shingles with probability of about 0.6,
# so all sketches miss it once in 10,000 pairs.
SKETCHES = 10

# Up to this size the pairs of a bucket take less room than its texts, which come once per sketch.
PAIRED_TEXTS = 8

# Texts of larger buckets are compared in parts of about this many shingles of four bytes.
PART_SHINGLES = 2_000_000

_HASH = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of hashed ``words``, equal ones told apart by their occurrence; never empty.

    A text shorter than a shingle is one shingle.
    """
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        shingles = scramble(shingles * _HASH + words[i : i + n])
    order = np.argsort(shingles, kind="stable")
    in_order = shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
    occurrence = np.empty(n, np.uint64)
    occurrence[order] = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    return scramble(shingles + occurrence * _HASH)


def sketches(shingles: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """One 64-bit key per sketch: the two shingles with the smallest hashes, in the order of the text."""
    seeds = scramble(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    if len(shingles) > 2:
        least = np.sort(np.argpartition(seeds[:, None] * shingles, 1, axis=1)[:, :2], axis=1)
    else:
        least = np.tile(np.array([0, len(shingles) - 1]), (count, 1))
    return scramble(scramble(seeds + shingles[least[:, 0]]) + shingles[least[:, 1]])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of both texts; 0 where that is below ``least``.

    Labelled shingles occur once in a text, so the best alignment is the longest
    rising run of their positions in the other text.  At the similarity ``least``
    no aligned pair lies further off the diagonal than ``band``.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    band = total - 2 * needed
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    if near.sum() < needed - 1e-9:
        return 0.0
    order = np.argsort(in_a[near])
    ends: list[int] = []
    for position in in_b[near][order].tolist():
        if not ends or position > ends[-1]:
            ends.append(position)
        else:
            ends[bisect_left(ends, position)] = position
    found = len(ends) / (total - len(ends))
    return found if found >= least - 1e-12 else 0.0


def _named(documents: DataFrame) -> DataFrame:
    """Texts with at least one word and a digest that names each text."""
    return documents.select("doc_id", F.md5("text").alias("name"), "text").filter(F.col("text").rlike(WORD))


def links_within(texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """Near copies among ``texts`` (their shingles), by position: enough links to join all that a chain of near copies joins."""
    sizes = np.array([len(t) for t in texts])
    _, shingle = np.unique(np.concatenate(texts), return_inverse=True)
    holders = np.repeat(np.arange(len(texts)), sizes)[np.argsort(shingle, kind="stable")]
    borders = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    of_text = np.split(shingle, np.cumsum(sizes)[:-1])
    links, open_ = [], np.ones(len(texts), bool)
    for first in range(len(texts)):
        waiting = [first] if open_[first] else []
        open_[first] = False
        while waiting and open_.any():
            text = waiting.pop()
            own = of_text[text]
            lists = [holders[start:end] for start, end in zip(borders[own].tolist(), borders[own + 1].tolist(), strict=True)]
            shared = np.bincount(np.concatenate(lists), minlength=len(texts))
            needed = SIMILARITY * (sizes + sizes[text]) / (1 + SIMILARITY)
            for other in np.flatnonzero(open_ & (shared >= needed - 1e-9)).tolist():
                if similarity(texts[text], texts[other]) > 0:
                    links.append((text, other))
                    open_[other] = False
                    waiting.append(other)
    return links


def _sketched(texts: DataFrame) -> DataFrame:
    """The keys of every text's sketches, with its number of shingles: ``name``, ``key``, ``size``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [labelled_shingles(word_hashes(text.as_py())) for text in batch.column(1)]
            names = np.repeat(np.arange(len(shingles)), SKETCHES)
            flat = np.concatenate([sketches(s) for s in shingles]) if shingles else np.zeros(0, np.uint64)
            sizes = np.array([len(s) for s in shingles], np.int32)[names]
            columns = [batch.column(0).take(pa.array(names)), pa.array(flat.view(np.int64)), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["name", "key", "size"])

    return texts.select("name", "text").mapInArrow(compute, "name string, key long, size int")


def _pairs(keys: DataFrame, buckets: DataFrame) -> DataFrame:
    """All pairs of texts that share a small bucket."""
    small = keys.join(buckets.filter(F.col("texts") <= PAIRED_TEXTS), "key").groupBy("key").agg(F.collect_list("name").alias("names"))
    pairs = small.select(F.explode("names").alias("a"), "names").select("a", F.explode("names").alias("b"))
    return pairs.filter("a < b").distinct()


def _parts(keys: DataFrame, buckets: DataFrame) -> DataFrame:
    """The texts of large buckets in parts that fit one task: ``part``, ``name``.  Any two texts of a bucket share a part."""
    # Two blocks make a part.
    blocks = F.when(F.col("shingles") <= PART_SHINGLES, 1).otherwise(F.ceil(2 * F.col("shingles") / PART_SHINGLES)).cast("long")
    large = buckets.filter(F.col("texts") > PAIRED_TEXTS).select("key", blocks.alias("blocks"))
    dealt = keys.join(large, "key").withColumn("block", F.pmod(F.xxhash64("name"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    dealt = dealt.select("key", "name", "block", F.explode(others).alias("other"))
    return dealt.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "name")


def _shingled(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The packed shingles of the texts that ``members`` names."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [labelled_shingles(word_hashes(t.as_py())).astype(np.uint32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["name", "shingles"])

    wanted = texts.select("name", "text").join(members.distinct(), "name").mapInArrow(shingle, "name string, shingles binary")
    return materialize(wanted.groupBy("name").agg(F.first("shingles").alias("shingles")), "shingles")


def _linked_pairs(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """The pairs whose alignment reaches the similarity bound."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2), batch.column(3), strict=True)
            alike = [similarity(*(np.frombuffer(x.as_py(), np.uint32) for x in pair)) > 0 for pair in both]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    sides = pairs.join(shingled.select(F.col("name").alias("a"), F.col("shingles").alias("of_a")), "a")
    sides = sides.join(shingled.select(F.col("name").alias("b"), F.col("shingles").alias("of_b")), "b")
    return sides.select("a", "b", "of_a", "of_b").mapInArrow(align, "a string, b string")


def _linked_parts(parts: DataFrame, shingled: DataFrame) -> DataFrame:
    """Links that join the near copies within each part."""

    def solve(names: list[str], packed: list[bytes]) -> pa.RecordBatch:
        links = links_within([np.frombuffer(p, np.uint32) for p in packed])
        columns = [pa.array([names[link[side]] for link in links], pa.string()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, names, packed = None, [], []
        for batch in batches:
            for of, name, shingles in zip(*batch.columns, strict=True):
                if names and of.as_py() != part:
                    yield solve(names, packed)
                    names, packed = [], []
                part = of.as_py()
                names.append(name.as_py())
                packed.append(shingles.as_py())
        if names:
            yield solve(names, packed)

    together = parts.join(shingled, "name").select("part", "name", "shingles")
    return together.repartition("part").sortWithinPartitions("part").mapInArrow(search, "a string, b string")


def _links(texts: DataFrame) -> DataFrame:
    """Pairs of near copies that join all texts of a group: ``a``, ``b``."""
    keys = materialize(_sketched(texts).distinct(), "sketches")
    buckets = keys.groupBy("key").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles")).filter("texts > 1")
    buckets = materialize(buckets, "buckets")
    pairs, parts = materialize(_pairs(keys, buckets), "near-pairs"), materialize(_parts(keys, buckets), "near-parts")
    shingled = _shingled(texts, pairs.select(F.explode(F.array("a", "b")).alias("name")).union(parts.select("name")))
    return _linked_pairs(pairs, shingled).union(_linked_parts(parts, shingled))


def connected_components(links: DataFrame) -> DataFrame:
    """The least member of the component of every node in ``links`` (``a``, ``b``): ``node``, ``component``.

    Every round hangs the neighbours of a node on the least of them, first the
    larger neighbours, then the smaller ones, until every component is a star.
    The rounds grow with the logarithm of the longest chain.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct(), "links")
    seen = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first()) != seen:
        seen = state
        both = stars.union(stars.select("up", "node"))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.col("node")).alias("least"))
        large = both.join(least, "node").filter("up > node").select(F.col("up").alias("node"), F.col("least").alias("up")).distinct()
        large = materialize(large.filter("node <> up"), "links")
        least = large.groupBy("node").agg(F.min("up").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "up")).alias("node"), F.col("least").alias("up"))
        stars = materialize(small.filter("node <> up").distinct(), "links")
    return stars.select("node", F.col("up").alias("component"))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``name`` (a digest of the text), ``group_id``.

    ``group_id`` is the smallest ``doc_id`` of the group.  One row per input
    row.  Documents with equal texts share a group, and so do those that a chain
    of near copies joins.  Null texts and texts without words are groups of
    their own, with their ``doc_id`` as group.  Columns other than ``doc_id``
    and ``text`` may have any name.
    """
    texts = _named(documents)
    groups = connected_components(_links(texts))
    names = materialize(documents.select("doc_id", F.when(F.col("text").rlike(WORD), F.md5("text")).alias("name")), "document-names")
    ids = names.filter("name is not null").groupBy("name").agg(F.min("doc_id").alias("first_id"))
    ids = ids.join(groups, ids["name"] == groups["node"], "left").withColumn("component", F.coalesce("component", "name"))
    least = ids.groupBy("component").agg(F.min("first_id").alias("group_id"))
    of_name = materialize(ids.join(least, "component").select(F.col("name").alias("of_name"), "group_id"), "groups")
    found = names.join(of_name, F.col("name") == F.col("of_name"), "left")
    return found.select("doc_id", "name", F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every group, the one with the smallest ``doc_id``, with all its columns.

    Rows that agree in ``doc_id`` and ``text`` are one document and stay together.
    """
    gone = group_near_duplicates(documents).filter("doc_id > group_id or (doc_id is not null and group_id is null)")
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("name").alias("gone_name")).distinct()
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.md5("text").alias("name"))
    return rows.join(gone, (rows["doc_id"] == gone["gone_id"]) & (rows["name"] == gone["gone_name"]), "left_anti").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``folder``."""
    return group_near_duplicates(tables.table(spark, folder, "documents")).select("doc_id", "group_id")
