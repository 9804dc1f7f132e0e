"""Rank documents for text queries by the words they share, with an index that skips most of it.

Terms are runs of letters and digits, ASCII letters in lower case, any other
character beyond ASCII counting as a letter.  A rare term weighs more, repeats
in a document count less and less, and long documents are marked down.

:func:`index_documents` writes one segment of the index per stretch of
documents.  A segment sorts its documents by length and splits each term's
postings into blocks, so the shortest document and the highest count of a block
bound what any document in it can score.  :func:`search` runs Block-Max MaxScore
over every segment: terms that can't lift a document among the best by
themselves only add to documents that others found, and only while their
blocks' bounds leave a chance.  The best of all segments are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.workspace import materialize

TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A segment ends at whichever comes first; a task holds one at a time.
SEGMENT_BYTES = 16_000_000
SEGMENT_DOCUMENTS = 65_536

BLOCK_DOCUMENTS = 1024
# A posting takes 16 bits: ten for the document's place in its block, six for its count.
COUNT_BITS = 6
HIGH_COUNT = 2**COUNT_BITS - 1

# A task answers about this many queries at a time.
QUERY_PART = 2048

_INDEX = """segment long, term binary, block int, holders long, most long, least long, postings binary, high binary,
            doc_ids binary, lengths binary, words long"""

_SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends`` into one binary value each."""
    offsets = np.concatenate([[0], ends * data.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _numbering() -> defaultdict[bytes, int]:
    """Numbers for words, counting up from 0 as they are first asked for."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _segment(number: int, documents: list[tuple[int, np.ndarray]], vocabulary: dict[bytes, int]) -> pa.RecordBatch:
    """The index rows of some documents (ids and numbered words): one per term and block, and one that lists them."""
    documents = sorted(documents, key=lambda d: (len(d[1]), d[0]))
    lengths = np.array([len(words) for _, words in documents])
    pairs = np.concatenate([words for _, words in documents]).astype(np.int64) << 32
    pairs, counts = np.unique(pairs | np.repeat(np.arange(len(documents)), lengths), return_counts=True)
    terms, places = pairs >> 32, pairs & 0xFFFFFFFF
    blocks = places // BLOCK_DOCUMENTS
    starts = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])]))
    ends = np.append(starts[1:], len(pairs))
    packed = (places % BLOCK_DOCUMENTS << COUNT_BITS | np.minimum(counts, HIGH_COUNT)).astype(np.uint16)
    high = counts >= HIGH_COUNT
    columns = {
        "term": pa.array(list(vocabulary), pa.binary()).take(pa.array(terms[starts])),
        "block": pa.array(blocks[starts].astype(np.int32)),
        "holders": pa.array(ends - starts),
        "most": pa.array(np.maximum.reduceat(counts, starts)),
        "least": pa.array(lengths[places[starts]]),
        "postings": _binary(packed, ends),
        "high": _binary(counts[high], np.cumsum(high)[ends - 1]),
    }
    ids = np.array([i for i, _ in documents], np.int64)
    listing = {"holders": [len(ids)], "doc_ids": [ids.tobytes()], "lengths": [lengths.tobytes()], "words": [int(lengths.sum())]}
    kinds = {"segment": pa.int64()} | {n: c.type for n, c in columns.items()} | {"doc_ids": pa.binary(), "lengths": pa.binary(), "words": pa.int64()}
    empty = lambda name, size: pa.nulls(size, kinds[name])
    parts = []
    for values, size in ((columns, len(starts)), ({n: pa.array(v, kinds[n]) for n, v in listing.items()}, 1)):
        values = values | {"segment": pa.array(np.full(size, number))}
        parts.append(pa.RecordBatch.from_arrays([values.get(n, empty(n, size)) for n in kinds], list(kinds)))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def index_documents(documents: DataFrame) -> DataFrame:
    """The index of ``documents`` (``doc_id``, ``text``): one row per segment, term and block, and one per segment.

    Null texts and those without a term aren't ranked, nor are rows without an
    id.  Rows that share an id count as documents of their own.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, vocabulary = TaskContext.get().partitionId() << 32, [], 0, _numbering()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().translate(_SEPARATED).split()
                if words:
                    held.append((doc, np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))))
                    size += len(text.as_buffer())
                if size >= SEGMENT_BYTES or len(held) == SEGMENT_DOCUMENTS:
                    yield _segment(number, held, vocabulary)
                    number, held, size, vocabulary = number + 1, [], 0, _numbering()
        if held:
            yield _segment(number, held, vocabulary)

    named = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    # Segments are numbered as they are built, so every reader needs the same build.
    return materialize(named.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(build, _INDEX), "search-index")


class Segment:
    """The postings of some terms in one segment, ready for queries."""

    def __init__(self, rows: pa.Table, documents: int, words: int) -> None:
        listing = rows.filter(rows["doc_ids"].is_valid())
        self.ids, lengths = (np.frombuffer(listing[c][0].as_py(), np.int64) for c in ("doc_ids", "lengths"))
        penalty = lambda n: 8 * (10 + 90 * n * documents // words)
        self.penalties = penalty(lengths)
        rows = rows.filter(rows["doc_ids"].is_null())
        self.postings, self.high = rows["postings"], rows["high"]
        terms = rows["term"].combine_chunks().dictionary_encode()
        self.terms = terms.indices.to_numpy()
        blocks, self.weights = rows["block"].to_numpy(), rows["weight"].to_numpy()
        most = rows["most"].to_numpy()
        shape = len(terms.dictionary), -(-len(self.ids) // BLOCK_DOCUMENTS)
        self.rows, self.bounds = np.full(shape, -1), np.zeros(shape, np.int64)
        self.rows[self.terms, blocks] = np.arange(len(blocks))
        self.bounds[self.terms, blocks] = self.weights * (10**9 * most // (1000 * most + penalty(rows["least"].to_numpy())))
        self.opened = {}

    def open(self, row: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Unpack one block of a term: places of its documents in the block, and what each scores."""
        if row not in self.opened:
            packed = np.frombuffer(self.postings[row].as_py(), np.uint16)
            places, counts = packed >> COUNT_BITS, (packed & HIGH_COUNT).astype(np.int64)
            counts[counts == HIGH_COUNT] = np.frombuffer(self.high[row].as_py(), np.int64)
            penalties = self.penalties[block * BLOCK_DOCUMENTS + places.astype(np.int64)]
            self.opened[row] = places, self.weights[row] * (10**9 * counts // (1000 * counts + penalties))
        return self.opened[row]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query, best first, ties to the smaller id."""
        terms = terms[np.argsort(self.bounds[terms].max(1), kind="stable")]
        bounds = self.bounds[terms]
        together = np.cumsum(bounds.max(1))
        ids, scores, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        chances = bounds.sum(0)
        for block in np.argsort(-chances, kind="stable").tolist():
            if chances[block] < limit:
                break
            # The terms before this one can't reach the limit even together: only later ones find documents.
            essential = int(np.searchsorted(together, limit))
            rows, gained = self.rows[terms, block].tolist(), np.zeros(BLOCK_DOCUMENTS, np.int64)
            for row in rows[essential:]:
                if row >= 0:
                    places, gains = self.open(row, block)
                    gained[places] += gains
            found = np.flatnonzero(gained)
            possible = np.cumsum(bounds[:essential, block])
            for i in range(essential - 1, -1, -1):
                found = found[gained[found] + possible[i] >= limit]
                if not len(found):
                    break
                if rows[i] >= 0:
                    places, gains = self.open(rows[i], block)
                    gained[places] += gains
            found = found[gained[found] >= limit]
            ids = np.concatenate([ids, self.ids[block * BLOCK_DOCUMENTS + found]])
            scores = np.concatenate([scores, gained[found]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                limit = max(1, int(scores[-1]))
        return ids, scores


def query_terms(queries: DataFrame) -> DataFrame:
    """The different terms of every query: ``item_id``, ``term``."""
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), 1)
    return queries.select("item_id", F.explode(terms.cast("array<binary>")).alias("term")).distinct()


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of ``index`` for every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``; rows that share an item are one
    query with the terms of all.  Only scores above 0 are ranked, equal ones by
    ``doc_id``.  A query without terms, or none that a document holds, has no rows.
    """
    terms = materialize(query_terms(queries), "query-terms")
    total = index.filter("doc_ids is not null").agg(F.sum("holders"), F.sum("words")).first()
    documents, words = total[0] or 0, total[1] or 0
    held = materialize(index.join(terms.select("term").distinct(), "term", "left_semi"), "query-postings")
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.sum("holders") + 1))).alias("weight")
    weights = held.groupBy("term").agg(weight)
    parts = max(1, -(-terms.select("item_id").distinct().count() // QUERY_PART))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")
    asked = terms.withColumn("part", part).groupBy("term", "part").agg(F.collect_list(F.struct("item_id")).alias("items"))
    asked = asked.join(weights.filter("weight > 0"), "term")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    listings = index.filter("doc_ids is not null").select("*", every_part)
    kind = queries.schema["item_id"].dataType

    def answer(rows: pa.Table) -> pa.Table:
        postings = rows.filter(rows["items"].is_valid())
        found = []
        if len(postings):
            segment, asks = Segment(rows, documents, words), defaultdict(list)
            _, first = np.unique(segment.terms, return_index=True)
            for term, items in enumerate(postings["items"].take(pa.array(first)).to_pylist()):
                for item in items:
                    asks[item["item_id"]].append(term)
            found = [(item, *segment.best(np.array(terms), k)) for item, terms in asks.items()]
        items = [item for item, ids, _ in found for _ in ids]
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (1, 2)]
        item_type = rows.schema.field("items").type.value_type.field(0).type
        return pa.table([pa.array(items, item_type), *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    together = held.join(asked, "term").unionByName(listings, allowMissingColumns=True)
    best = together.groupBy("segment", "part").applyInArrow(answer, f"item_id {kind.simpleString()}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``folder`` that match each benchmark item best."""
    index = index_documents(tables.table(spark, folder, "documents"))
    return search(index, tables.table(spark, folder, "benchmark"), 10)
