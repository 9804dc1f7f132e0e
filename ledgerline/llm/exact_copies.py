"""Find documents with equal texts through an index of live digests that can grow, shrink and be updated.

Texts are equal when they are identical after every run of white space became
one space.  A text is known by the SHA-256 digest of that form.  Digests are
dealt into shards, and one task keeps a shard in a cuckoo filter
(:class:`CuckooIndex`): short marks in two possible buckets per digest say
whether it may be known, the digest stored with the mark decides.  A filter that
overflows is rebuilt larger from its stored digests.

The result of :func:`update_digests` is a plain table, one row per live text.
Handed in again it takes further documents, and texts withdrawn from the
collection leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.llm.words import scramble
from ledgerline.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A shard of this many texts takes about 80 MB.
SHARD_TEXTS = 1_000_000
# Small collections are still split this often, so that several tasks share the work.
LEAST_SHARDS = 12

# Texts with more than this share of all rows are matched without a shuffle; there can't be more than 1 / share.
COMMON_SHARE = 0.001

_LIVE = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """A set of 256-bit digests, each with a number under which callers keep what belongs to it.

    A digest lies in one of two buckets of four slots.  Slots hold a 16-bit mark
    and the digest's number; a full bucket moves one of its digests to that one's
    other bucket.
    """

    SLOTS = 4
    MOST_MOVES = 200

    def __init__(self, buckets: int = 256) -> None:
        self.keys = np.zeros((0, 4), np.uint64)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, self.SLOTS), np.uint16)
        self.numbers = np.zeros((buckets, self.SLOTS), np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark and both buckets of every key."""
        last = np.uint64(len(self.marks) - 1)
        marks = keys[:, 1] % np.uint64(65535) + np.uint64(1)
        one = keys[:, 0] & last
        return marks.astype(np.uint16), one.astype(np.int64), (one ^ (scramble(marks) & last)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for those that aren't in the index."""
        marks, one, other = self._places(keys)
        found = np.full(len(keys), -1)
        for buckets in (one, other):
            rows, slots = np.nonzero(self.marks[buckets] == marks[:, None])
            numbers = self.numbers[buckets[rows], slots]
            same = (self.keys[numbers] == keys[rows]).all(1)
            found[rows[same]] = numbers[same]
        return found

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add different keys that aren't in the index yet; returns their numbers, which count up from 0."""
        numbers = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        if not self._place(numbers):
            self._grow(numbers)
        return numbers

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys; those that aren't in the index change nothing."""
        numbers = self.find(keys)
        gone = numbers[numbers >= 0]
        _, one, other = self._places(self.keys[gone])
        for buckets in (one, other):
            rows, slots = np.nonzero((self.marks[buckets] > 0) & (self.numbers[buckets] == gone[:, None]))
            self.marks[buckets[rows], slots] = 0

    def live(self) -> np.ndarray:
        """The numbers of all keys in the index."""
        return np.sort(self.numbers[self.marks > 0])

    def _place(self, waiting: np.ndarray) -> bool:
        """Put numbered keys into buckets; False when some found no place."""
        at = self._places(self.keys[waiting])[1]
        for move in range(self.MOST_MOVES):
            if not len(waiting):
                return True
            # A bucket takes one key a move.
            buckets, first = np.unique(at, return_index=True)
            free = self.marks[buckets] == 0
            slots = np.where(free.any(1), free.argmax(1), move % self.SLOTS)
            moved = self.numbers[buckets, slots][~free.any(1)]
            self.marks[buckets, slots] = self._places(self.keys[waiting[first]])[0]
            self.numbers[buckets, slots] = waiting[first]
            left = np.ones(len(waiting), bool)
            left[first] = False
            came_from = np.concatenate([at[left], buckets[~free.any(1)]])
            waiting = np.concatenate([waiting[left], moved])
            _, one, other = self._places(self.keys[waiting])
            at = np.where(came_from == one, other, one)
        self._homeless = waiting
        return not len(waiting)

    def _grow(self, added: np.ndarray) -> None:
        """Build a table of at least twice the size from the stored keys."""
        numbers, buckets = np.union1d(self.live(), np.union1d(added, self._homeless)), len(self.marks)
        while True:
            buckets *= 2
            self._clear(buckets)
            if len(numbers) < 0.9 * self.SLOTS * buckets and self._place(numbers):
                return


def text_digest(text: Column | str) -> Column:
    """SHA-256 of ``text`` with every run of white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The copies of a text in one batch as one row: ``digest``, the smallest id and their number."""
    for batch in batches:
        copies = pa.Table.from_batches([batch]).group_by("digest")
        merged = copies.aggregate([("doc_id", "min"), ([], "count_all")])
        merged = merged.select(["digest", "doc_id_min", "count_all"]).rename_columns(["digest", "keep_id", "group_size"])
        yield from merged.to_batches()


def _numbers(column: pa.Array) -> np.ndarray:
    """64-bit integers with the largest one for null, so that null ids come last."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the rows of each shard through an index of its own; a shard's withdrawals come before its arrivals."""

    def result() -> pa.RecordBatch:
        live = index.live()
        ids = pa.array(least[live], mask=least[live] == np.iinfo(np.int64).max)
        data = pa.py_buffer(index.keys[live].tobytes())
        digests = pa.Array.from_buffers(pa.binary(32), len(live), [None, data]).cast(pa.binary())
        return pa.RecordBatch.from_arrays([digests, ids, pa.array(sizes[live])], ["digest", "keep_id", "group_size"])

    shard, index = None, None
    for batch in batches:
        shards, steps = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        digests = batch.column(2).cast(pa.binary(32))
        keys = np.frombuffer(digests.buffers()[1], np.uint64).reshape(-1, 4)[digests.offset : digests.offset + len(digests)]
        ids, counts = _numbers(batch.column(3)), batch.column(4).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero((shards[1:] != shards[:-1]) | (steps[1:] != steps[:-1])) + 1
        for start, end in zip([0, *changes], [*changes, len(shards)], strict=True):
            if start == end:
                continue
            if shards[start] != shard:
                if index:
                    yield result()
                shard, index = shards[start], CuckooIndex()
                least, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if steps[start] == 1:
                index.delete(keys[start:end])
                continue
            different, each = np.unique(keys[start:end], axis=0, return_inverse=True)
            numbers = index.find(different)
            new = numbers < 0
            numbers[new] = index.insert(different[new])
            least = np.concatenate([least, np.full(new.sum(), np.iinfo(np.int64).max)])
            sizes = np.concatenate([sizes, np.zeros(new.sum(), np.int64)])
            np.minimum.at(least, numbers[each], ids[start:end])
            np.add.at(sizes, numbers[each], counts[start:end])
    if index:
        yield result()


def update_digests(arrivals: DataFrame, live: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live texts after ``arrivals`` joined them: ``digest``, ``keep_id`` (smallest id) and ``group_size`` (rows).

    ``arrivals`` has ``doc_id`` and ``digest``, ``live`` is an earlier result and
    ``withdrawn`` has the digests of texts that leave it with all their copies
    first, so that a withdrawn text that arrives again counts anew.  Null ids
    come after all others.
    """
    merged = arrivals.select("digest", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(_combined, _LIVE)
    steps = [(2, merged)]
    known = arrivals.count()
    if live is not None:
        steps.append((0, live.select("digest", "keep_id", "group_size")))
        known += live.count()
    if withdrawn is not None:
        nothing = F.lit(0).cast("long")
        steps.append((1, withdrawn.select("digest", nothing.alias("keep_id"), nothing.alias("group_size"))))
    shards = max(LEAST_SHARDS, -(-known // SHARD_TEXTS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    rows = [frame.select(shard, F.lit(step).alias("step"), "digest", "keep_id", "group_size") for step, frame in steps]
    together = rows[0]
    for more in rows[1:]:
        together = together.union(more)
    return together.repartition("shard").sortWithinPartitions("shard", "step").mapInArrow(_indexed, _LIVE)


def group_exact_copies(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and whether it is ``kept``.

    Of equal texts the row with the smallest ``doc_id`` stays.  Null texts are
    empty ones.  Rows that share ``doc_id`` and text count in ``group_size`` and
    are kept or dropped together; rows without an id stay only if no copy has one.
    """
    rows = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("digest")), "text-digests")
    groups = materialize(update_digests(rows), "live-digests")
    # A text copied very often would fill one task of the join below; there are few such texts.
    common = groups.filter(F.col("group_size") > COMMON_SHARE * rows.count())
    matched = rows.join(F.broadcast(common), "digest").unionByName(
        rows.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(groups, "digest")
    )
    return matched.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def documents_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with the document that stays for its text."""
    groups = group_exact_copies(tables.table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
