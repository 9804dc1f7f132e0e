"""Find every window of a fixed length that occurs more than once in a collection of texts.

A text is a sequence of units, words or bytes.  Shipping each window would
multiply the text, so windows travel in fragments.  Among the short grams inside
a window the one with the smallest hash is its anchor.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs: a run of windows with one
anchor is a fragment.  Three steps follow.

1. Anchors are counted.  They travel packed, many to a row, and only those that
   occur again go on.
2. The fragments of such anchors are cut out of the texts and brought together.
3. A group of fragments is small enough for one task, which finds the repeated
   windows by the method given.

Each window lies in exactly one fragment, and all texts are searched.

A passage that very many texts share would bring all their fragments into one
group.  A look at some of the texts tells which anchors are that common.  Windows
with such an anchor skip the three steps: each travels on its own, as a hash, and
Spark spreads them by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import scramble
from ledgerline.workspace import materialize

# Anchors are dealt out into groups of about this many fragments, and into 4,096 groups at least.
GROUP_FRAGMENTS = 1_000_000
LEAST_GROUP_BITS = 12

# Anchors of more fragments than this are common; of a large collection, those of more than a millionth of all.
COMMON_FRAGMENTS = 50_000
COMMON_SHARE = 1e-6
# The share of texts that is looked at to find them.
LOOKED_AT = 1 / 64

# Fragments of several anchors are solved together up to this many bytes.
SOLVED_BYTES = 3_000_000


# Inside this module numbers below this one stand for null ids, so these come before all others.
LEAST_ID = -(2**62)


@dataclass(frozen=True)
class Sequence:
    """How texts become sequences, and which windows count as repeated.

    ``grams(text, size)`` gives one hash for every ``size`` units in a row; ``cut(text)``
    the bytes of the text and the start and end byte of each unit.  ``repeated(pieces, docs, counts)``
    returns one flag per window for fragments that begin with ``counts`` windows.
    """

    window: int
    gram: int
    grams: Callable[[str, int], np.ndarray]
    cut: Callable[[str], tuple[bytes, np.ndarray, np.ndarray]]
    repeated: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]

    def fragments(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return fragments(self.grams(text, self.gram), self.window - self.gram + 1)


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbours, by doubling the stretch looked at."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def fragments(grams: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of every fragment.

    The number is negative where the text has the anchor's gram more than once
    nearby, as windows of one fragment can then be equal.
    """
    if len(grams) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    least = sliding_minimum(grams, span)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchors, counts = least[starts], np.diff(np.append(starts, len(least)))
    # A gram is chosen when it is the least of some window: the largest least of the windows over it.
    beside = np.zeros(span - 1, np.uint64)
    highest = ~sliding_minimum(~np.concatenate([beside, least, beside]), span)
    chosen = grams[grams == highest]
    nearby = np.isin(anchors, chosen[1:][chosen[1:] == chosen[:-1]])
    return scramble(anchors), starts.astype(np.int32), np.where(nearby, -counts, counts).astype(np.int32)


def _common_anchors(texts: DataFrame, sequence: Sequence) -> tuple[np.ndarray, int]:
    """Anchors with too many fragments for one task, about a million at most, and the bits that number the groups of the others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(sequence.fragments(text.as_py())[0].view(np.int64))], ["anchor"])

    seen = texts.select("text").sample(LOOKED_AT, seed=0).mapInArrow(find, "anchor long")
    counted = materialize(seen.groupBy("anchor").count(), "anchors-seen")
    total = (counted.agg(F.sum("count")).first()[0] or 0) / LOOKED_AT
    least = max(COMMON_FRAGMENTS, COMMON_SHARE * total) * LOOKED_AT
    common = counted.filter(F.col("count") > least).select("anchor").toArrow().column(0).to_numpy()
    return np.sort(common.view(np.uint64)), max(LEAST_GROUP_BITS, int(total / GROUP_FRAGMENTS).bit_length())


def _repeated_among_common(texts: DataFrame, sequence: Sequence, common: np.ndarray, across: bool) -> DataFrame:
    """Repeated windows with a common anchor, each as a stretch of its own."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, version in zip(*batch.columns, strict=True):
                anchors, starts, counts = sequence.fragments(text.as_py())
                chosen = np.repeat(np.isin(anchors, common), np.abs(counts))
                if chosen.any():
                    first = np.flatnonzero(chosen)
                    hashes = sequence.grams(text.as_py(), sequence.window)[first].view(np.int64)
                    names = [np.full(len(first), doc.as_py(), np.int64), np.full(len(first), version.as_py(), np.int32)]
                    columns = [pa.array(c) for c in (hashes, *names, first.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["hash", "doc", "version", "first"])

    windows = texts.mapInArrow(find, "hash long, doc long, version int, first int")
    met = windows.groupBy("hash").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"), F.count("*").alias("n"))
    again = met.filter("earliest < latest" if across else "n > 1")
    repeated = windows.join(again, "hash").filter(F.col("doc") > F.col("earliest") if across else F.lit(True))
    return repeated.select("doc", "version", "first", (F.col("first") + 1).alias("stop"))


def _packed_anchors(texts: DataFrame, sequence: Sequence, common: np.ndarray, bits: int) -> DataFrame:
    """The anchors of all texts that are not ``common``, one row per batch and group."""

    def rare(text: str) -> list[np.ndarray]:
        found = sequence.fragments(text)
        return [x[~np.isin(found[0], common)] for x in found] if len(common) else found

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rare(t.as_py()) for t in batch.column(1)]
            if not found:
                continue
            anchors, starts, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            sizes = [len(f[0]) for f in found]
            docs, versions = (np.repeat(batch.column(i).to_numpy(), sizes) for i in (0, 2))
            groups = (anchors >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(groups, kind="stable")
            names, at = np.unique(groups[order], return_index=True)
            parts = [np.split(x[order], at[1:]) for x in (anchors, docs, versions, starts, counts)] if len(names) else [[]] * 5
            columns = [pa.array(names, pa.int32()), *(pa.array([p.tobytes() for p in x], pa.binary()) for x in parts)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "anchors", "docs", "versions", "starts", "counts"])

    return texts.mapInArrow(pack, "group int, anchors binary, docs binary, versions binary, starts binary, counts binary")


def _repeated_anchors(packed: DataFrame, across: bool) -> DataFrame:
    """The fragments whose anchor occurs again (``across``: in another document)."""

    def unpack(rows: list[list[bytes]]) -> pa.RecordBatch:
        kinds = (np.uint64, np.int64, np.int32, np.int32, np.int32)
        anchors, docs, versions, starts, counts = (np.frombuffer(b"".join(x), k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True))
        order = np.argsort(anchors, kind="stable")
        anchors, docs, versions, starts, counts = (x[order] for x in (anchors, docs, versions, starts, counts))
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        size = np.diff(np.append(first, len(anchors)))
        again = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first) if across else size > 1
        keep = np.repeat(again, size) | (~np.bool_(across) & (counts < 0))
        columns = [anchors.view(np.int64)[keep], docs[keep], versions[keep], starts[keep], np.abs(counts[keep])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc", "version", "start", "count"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            for name, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != group and rows:
                    yield unpack(rows)
                    rows = []
                group = name
                rows.append(row)
        if rows:
            yield unpack(rows)

    return packed.repartition("group").sortWithinPartitions("group").mapInArrow(
        find, "anchor long, doc long, version int, start int, count int"
    )


def _pieces(texts: DataFrame, wanted: DataFrame, sequence: Sequence) -> DataFrame:
    """The fragments in ``wanted`` with their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, version, listed in zip(*batch.columns, strict=True):
                data, starts, ends = sequence.cut(text.as_py())
                anchors, first, counts = (listed.values.field(i).to_numpy() for i in range(3))
                last = np.minimum(first + counts + sequence.window - 2, len(ends) - 1)
                pieces = [data[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
                names = [np.full(len(first), doc.as_py(), np.int64), np.full(len(first), version.as_py(), np.int32)]
                columns = [pa.array(c) for c in (anchors, *names, first, counts)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], ["anchor", "doc", "version", "start", "count", "piece"])

    listed = wanted.groupBy("doc", "version").agg(F.collect_set(F.struct("anchor", "start", "count")).alias("listed"))
    joined = texts.join(listed, ["doc", "version"]).select("doc", "text", "version", "listed")
    return joined.mapInArrow(cut, "anchor long, doc long, version int, start int, count int, piece binary")


def _solved(pieces: DataFrame, sequence: Sequence) -> DataFrame:
    """Stretches of repeated windows: document, first window, window after the last."""

    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        docs, versions, starts, counts = (table.column(i).to_numpy() for i in (1, 2, 3, 4))
        flags = sequence.repeated(table.column(5).to_pylist(), docs, counts)
        # A stretch ends where its fragment does.
        owner = np.repeat(np.arange(len(docs)), counts)
        begins = flags & np.concatenate([[True], ~flags[:-1] | (owner[1:] != owner[:-1])])
        ends = flags & np.concatenate([~flags[1:] | (owner[1:] != owner[:-1]), [True]])
        at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        columns = [docs[owner[first]], versions[owner[first]], starts[owner[first]] + at[first], starts[owner[last]] + at[last] + 1]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc", "version", "first", "stop"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, anchor = [], 0, None
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            borders = np.flatnonzero(np.concatenate([[len(anchors) > 0 and anchors[0] != anchor], anchors[1:] != anchors[:-1]]))
            sizes = np.cumsum(batch.column(5).nbytes / max(1, len(anchors)) * np.ones(len(anchors)))
            start = 0
            for border in borders.tolist():
                if size + (sizes[border] - sizes[start]) > SOLVED_BYTES:
                    waiting.append(batch.slice(start, border - start))
                    yield solve(waiting)
                    waiting, size, start = [], 0, border
            waiting.append(batch.slice(start))
            size += sizes[-1] - sizes[start] if len(sizes) else 0
            anchor = anchors[-1] if len(anchors) else anchor
        if sum(map(len, waiting)):
            yield solve(waiting)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(collect, "doc long, version int, first int, stop int")


def repeated_stretches(documents: DataFrame, sequence: Sequence, across: bool) -> DataFrame:
    """Every text with its repeated windows: ``doc``, ``text``, ``stretches`` (``first`` and ``stop`` window; null for none).

    ``across`` leaves out windows that recur in their own document only.  Null
    texts are empty.  Documents without an id, and those that share one, are told
    apart by their texts.  Rows that agree in both count as documents of their own
    that share an id.
    """
    # Without nulls in the key, both joins below share one exchange of the texts.
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(-(2**63))
    key = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    shared = materialize(documents.groupBy(key.alias("doc")).count().filter("count > 1").select("doc", F.lit(True).alias("shared")), "shared-ids")
    texts = documents.select(key.alias("doc"), F.coalesce("text", F.lit("")).alias("text")).join(shared, "doc", "left")
    # The version is 0 for nearly all documents, so it takes no room in shuffles.
    texts = texts.select("doc", "text", F.when(F.col("shared"), F.hash("text")).otherwise(0).alias("version"))
    common, bits = _common_anchors(documents.select(F.coalesce("text", F.lit("")).alias("text")), sequence)
    wanted = _repeated_anchors(_packed_anchors(texts, sequence, common, bits), across)
    solved = _solved(_pieces(texts, wanted, sequence), sequence)
    if len(common):
        solved = solved.union(_repeated_among_common(texts, sequence, common, across))
    listed = solved.groupBy("doc", "version").agg(F.collect_list(F.struct("first", "stop")).alias("stretches"))
    return texts.join(listed, ["doc", "version"], "left").select(F.when(F.col("doc") >= LEAST_ID, F.col("doc")).alias("doc"), "text", "stretches")


def covered(stretches: pa.Scalar, window: int, size: int) -> np.ndarray:
    """One flag per unit: whether a window of ``stretches`` covers it."""
    change = np.zeros(size + 1, np.int32)
    if stretches.is_valid:
        first, stop = (stretches.values.field(i).to_numpy() for i in range(2))
        np.add.at(change, np.minimum(first, size), 1)
        np.add.at(change, np.minimum(stop + window - 1, size), -1)
    return np.cumsum(change[:-1]) > 0
