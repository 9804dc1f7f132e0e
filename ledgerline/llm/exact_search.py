"""Exact search for the largest inner products, by branch and bound over ball trees.

Candidates are split into shards.  One task builds a ball tree over a shard and
runs the queries through it in batches: a node's bound is the query's product
with its centre plus the query's length times its radius, children with larger
bounds come first, and nodes that can't beat a query's current k-th score are
skipped.  Every query first searches its own shard; the k-th score found there
goes with it to all others.

The module also holds what other searches share: :func:`best_of_groups` runs any
assignment of queries to groups of candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.workspace import materialize

# A shard of this many vectors of 64 components takes 64 MB.
SHARD_ROWS = 131_072
# Small tables are still split this often, so that several tasks share the work.
LEAST_SHARDS = 12

LEAF_ROWS = 256
QUERY_BATCH = 512

_RESULT = "query_id long, vec_id long, score double"


class BallTree:
    """Vectors with their ids, arranged in nested balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        """A node: centre, radius, smallest id, and either its rows or its two children."""
        members = self.vectors[rows]
        centre = members.mean(0)
        away = np.sqrt(((members - centre) ** 2).sum(1))
        radius, least = away.max(), self.ids[rows].min()
        if len(rows) <= LEAF_ROWS or radius == 0:
            return centre, radius, least, rows, None
        # Split halfway between one far member and the member furthest from it.
        one = members[away.argmax()]
        other = members[((members - one) ** 2).sum(1).argmax()]
        along = members @ (other - one)
        order = np.argsort(along, kind="stable")
        half = len(rows) // 2
        return centre, radius, least, None, (self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best per query, -inf where there are fewer.

        ``known`` is a score that ``k`` vectors elsewhere reach; lower ones are left out.
        The same two vectors have the same score in every tree.
        """
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        places = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        lengths = np.sqrt((queries**2).sum(1))
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            (centre, radius, least, rows, children), active = waiting.pop()
            bound = queries[active] @ centre + lengths[active] * radius
            bound += 1e-9 * (np.abs(bound) + lengths[active] * (np.sqrt(centre @ centre) + radius))  # rounding
            worst = scores[active, -1]
            better = (bound > worst) | ((bound == worst) & (least < ids[active, -1]))
            active = active[better & (bound >= known[active])]
            if not len(active):
                continue
            if children:
                # The last one pushed is searched first.
                nearer = [float((queries[active] @ child[0] + lengths[active] * child[1]).mean()) for child in children]
                waiting += [(children[i], active) for i in np.argsort(nearer, kind="stable")]
                continue
            found = queries[active] @ self.vectors[rows].T
            found[query_ids[active][:, None] == self.ids[rows][None]] = -np.inf
            all_scores = np.concatenate([scores[active], found], 1)
            all_ids = np.concatenate([ids[active], np.broadcast_to(self.ids[rows], found.shape)], 1)
            all_places = np.concatenate([places[active], np.broadcast_to(rows, found.shape)], 1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            ids[active], scores[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
            places[active] = np.take_along_axis(all_places, best, 1)
        # A matrix product rounds by the shape of its matrices; these sums don't.
        sums = (queries[:, None] * self.vectors[places]).sum(2)
        return ids, np.where((scores > -np.inf) & (sums >= known[:, None]), sums, -np.inf)


def usable(vectors: DataFrame, value: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """``vec_id`` and ``vector`` (``value`` of each component) of the rows whose vector has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    return rows.select("vec_id", F.transform("embedding", value).alias("vector"))


def without_repeats(vectors: DataFrame) -> DataFrame:
    """``vectors`` with each pair of ``vec_id`` and ``vector`` once, so that repeated rows take no places among the best.

    Only vectors whose id occurs again are compared; the others stay where they are.
    """
    again = vectors.groupBy(F.col("vec_id").alias("again")).count().filter("count > 1").select("again")
    again = materialize(again, "repeated-ids")
    same = F.col("vec_id").eqNullSafe(F.col("again"))
    return vectors.join(again, same, "left_anti").union(vectors.join(again, same, "left_semi").distinct())


def contenders(vectors: DataFrame, k: int) -> DataFrame:
    """The rows that can be among the ``k`` best of any query: of equal vectors, those with the ``k + 1`` smallest ids."""
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy")


def best_of_groups(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query and group the ``k`` best candidates: ``query_id``, ``vec_id``, ``score``.

    ``candidates`` has ``group``, ``vec_id`` and ``vector``; ``queries`` also
    ``known``, a score below which nothing is wanted.  A task holds the
    candidates of one group and reads its queries in batches.
    """
    held = candidates.select("group", F.lit(False).alias("asks"), "vec_id", F.lit(float("-inf")).alias("known"), "vector")
    asked = queries.select("group", F.lit(True).alias("asks"), "vec_id", "known", "vector")
    together = held.union(asked).repartition("group").sortWithinPartitions("group", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, tree = None, [], None
        for batch in batches:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            ids, known = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            changes = np.flatnonzero((groups[1:] != groups[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(groups)], strict=True):
                if start == end:
                    continue
                vectors = batch.column(4).slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                if groups[start] != group:
                    group, parts, tree = groups[start], [], None
                if not asks[start]:
                    parts.append((ids[start:end], vectors))
                    continue
                if tree is None and parts:
                    tree = BallTree(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    parts = []
                for at in range(0, end - start if tree else 0, QUERY_BATCH):
                    rows = slice(at, at + QUERY_BATCH)
                    query_ids = ids[start:end][rows]
                    found, scores = tree.search(query_ids, vectors[rows], known[start:end][rows], k)
                    real = scores > -np.inf
                    columns = [np.repeat(query_ids, k).reshape(-1, k)[real], found[real], scores[real]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return together.mapInArrow(search, _RESULT)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all groups per query, ties to the smaller id, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` as :func:`usable` gives them;
    ``is_query`` picks the queries by ``vec_id``.  A query is no candidate of its
    own.  Repeated rows count once.  Vectors meet only those with as many
    components.  Scores are exact for whole numbers whose products stay below 2**53.
    """
    vectors = materialize(without_repeats(vectors).withColumn("size", F.size("vector")), "search-vectors")
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    group = F.struct("size", home.alias("shard"))
    candidates = materialize(contenders(vectors, k).withColumn("group", F.xxhash64(group)), "search-candidates")
    queries = vectors.filter(is_query)
    at_home = queries.withColumn("group", F.xxhash64(group)).withColumn("known", F.lit(float("-inf")))
    first = materialize(best_of_groups(candidates, at_home, k), "search-first")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    elsewhere = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "size", F.coalesce("reached", F.lit(float("-inf"))).alias("known"), F.explode(others).alias("shard")
    )
    elsewhere = elsewhere.withColumn("group", F.xxhash64(F.struct("size", "shard")))
    return ranked(first.union(best_of_groups(candidates, elsewhere, k)), k)


def nearest_by_whole_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector of ``folder`` the ten with the largest product, components rounded down to 1/1024."""
    vectors = usable(tables.table(spark, folder, "embeddings"), lambda x: F.floor(x * 1024).cast("double"))
    found = largest_products(vectors, F.col("vec_id") % 100 == 0, 10)
    return found.withColumn("score", F.col("score").cast("long"))
