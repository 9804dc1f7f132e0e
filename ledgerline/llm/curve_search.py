"""Search for the largest inner products, along several space-filling curves.

Each curve turns the vectors at random, keeps a few coordinates, shifts them and
orders the vectors by their place on the Hilbert curve through these
coordinates.  The order is cut into windows of about equal size.  A query is
compared with all vectors of its own window and the two beside it, on every curve.

Curves bring vectors of like direction together, but a long vector can have a
large product with queries that point elsewhere.  So a check follows along the
first curve: the k-th score found so far goes with the query to the other
windows, where only vectors that can reach it are compared.  Windows whose
longest vector is too short for it are left out altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.llm.exact_search import SHARD_ROWS, best_of_groups, contenders, ranked, usable, without_repeats
from ledgerline.workspace import materialize

CURVES = 4
WINDOWS = 24
COORDINATES = 8
BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below ``2**bits``.

    From the highest bit down, each cell's corner decides how the coordinates
    below it are flipped or exchanged; the bits of all coordinates, Gray-decoded,
    make up the key.
    """
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit & 1).astype(bool)
            exchange = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ exchange)
            axes[i] = axes[i] ^ exchange if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip = np.where(axes[-1] >> bit & 1, flip ^ ((1 << bit) - 1), flip)
    keys = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray, curves: int = CURVES) -> np.ndarray:
    """The place of each vector's direction on every curve."""
    size = vectors.shape[1]
    kept = min(COORDINATES, size)
    unit = vectors / np.sqrt((vectors**2).sum(1, keepdims=True))
    keys = []
    for curve in range(curves):
        random = np.random.default_rng([size, curve])
        turned = unit @ np.linalg.qr(random.normal(size=(size, size)))[0][:, :kept]
        # Three standard deviations of a coordinate of a random direction fill half the cells; the shift moves them.
        spread = (turned * size**0.5 / 3 + 1) / 2
        cells = (np.clip(spread, 0, 1) + random.random(kept)) / 2 * (1 << BITS)
        keys.append(hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1)))
    return np.stack(keys, 1)


def _placed(vectors: DataFrame) -> DataFrame:
    """``vectors`` with their number of components, their ``length`` and their ``keys`` on all curves."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                values = rows.column(1).flatten().to_numpy().reshape(-1, size)
                keys = curve_keys(values)
                listed = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.reshape(-1))
                lengths = np.sqrt((values**2).sum(1))
                columns = [*rows.columns, pa.array(np.full(len(rows), size, np.int32)), pa.array(lengths), listed]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "size", "length", "keys"])

    return vectors.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, size int, length double, keys array<long>")


def nearest_along_curves(vectors: DataFrame, is_query: Column, k: int, windows: int = WINDOWS) -> DataFrame:
    """The ``k`` best vectors for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` without zero vectors; ``is_query``
    picks the queries by ``vec_id``.  A query is no candidate of its own.  Of
    equal vectors those with the smallest ids come first.  Repeated rows count
    once.  Vectors meet only those with as many components.
    """
    vectors = materialize(_placed(without_repeats(vectors)), "curve-keys")
    candidates = materialize(contenders(vectors, k), "curve-candidates")

    def on_curves(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.posexplode("keys").alias("curve", "key")).drop("keys")

    shares = F.array(*[F.lit(i / windows) for i in range(1, windows)])
    borders = on_curves(candidates).groupBy("size", "curve").agg(F.percentile_approx("key", shares, 10_000).alias("borders"))
    borders = materialize(borders, "curve-borders")
    window = F.size(F.filter("borders", lambda b: b < F.col("key")))
    # Many equal keys make a large window. One of more rows than a task should hold is split into parts, each of which
    # meets all of its queries.
    filled = on_curves(candidates).join(borders, ["size", "curve"]).groupBy("size", "curve", window.alias("window")).agg(
        F.ceil(F.count("*") / F.lit(SHARD_ROWS)).alias("parts"), F.max("length").alias("longest")
    )
    filled = filled.groupBy("size", "curve").agg(F.sort_array(F.collect_list(F.struct("window", "parts", "longest"))).alias("filled"))
    curves = materialize(borders.join(filled, ["size", "curve"]), "curve-windows")

    group = F.xxhash64("size", "curve", "window", "part").alias("group")
    own = F.element_at(F.filter("filled", lambda w: w["window"] == F.col("window")), 1)
    held = on_curves(candidates).join(curves, ["size", "curve"]).withColumn("window", window)
    held = held.withColumn("part", F.pmod(F.xxhash64("vec_id"), own["parts"])).select("curve", group, "vec_id", "vector")

    def asked(queries: DataFrame, beside: bool) -> DataFrame:
        """``queries`` for each part of the windows beside their own, or of all others that can hold a better vector."""
        placed = on_curves(queries).join(curves, ["size", "curve"]).withColumn("own", window)
        place = F.size(F.filter("filled", lambda w: w["window"] < F.col("own")))
        placed = placed.withColumn("place", place)
        near = lambda i: F.abs(i - F.col("place")) <= 1
        reaches = lambda w: F.col("length") * w["longest"] * (1 + 1e-9) >= F.col("known")
        wanted = F.filter("filled", (lambda w, i: near(i)) if beside else (lambda w, i: ~near(i) & reaches(w)))
        met = placed.where(F.lit(beside) | (F.col("curve") == 0)).withColumn("met", F.explode(wanted))
        met = met.withColumn("window", F.col("met.window")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met.parts") - 1)))
        return met.select(group, "vec_id", "vector", "known")

    queries = vectors.filter(is_query)
    near = asked(queries.withColumn("known", F.lit(float("-inf"))), beside=True)
    first = materialize(ranked(best_of_groups(held, near, k), k), "curve-first")
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("known"))
    rest = queries.join(reached, "vec_id", "left").withColumn("known", F.coalesce("known", F.lit(float("-inf"))))
    others = best_of_groups(held.where("curve = 0"), asked(rest, beside=False), k)
    return ranked(first.select("query_id", "vec_id", "score").union(others), k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector of ``folder`` the 20 with the largest inner product."""
    vectors = usable(tables.table(spark, folder, "embeddings")).filter(F.exists("vector", lambda x: x != 0))
    return nearest_along_curves(vectors, F.col("vec_id") % 20 == 0, 20)
