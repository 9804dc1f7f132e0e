"""Vector searches against all products, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import curve_search, exact_search

SCHEMA = "vec_id long, embedding array<float>, vector string"


def made_up_vectors(n: int = 1500) -> list[tuple]:
    """Random unit vectors, a third of them equal, then null, empty, zero, shorter and non-finite ones."""
    random = np.random.default_rng(0)
    vectors = random.normal(size=(n, 16))
    vectors[: n // 3] = vectors[0]
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
    odd = [None, [], [0.0] * 16, [1.0, 2.0], [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]


def expected(rows, every, k, value=lambda x: x):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    for i, v in usable:
        if i % every == 0:
            scores = [(-float(value(v) @ value(w)), j) for j, w in usable if j != i and len(w) == len(v)]
            yield i, sorted(scores)[:k]


def test_exact_search_matches_all_products(spark):
    rows = made_up_vectors()
    whole = lambda x: np.floor(x * 1024)
    vectors = exact_search.usable(spark.createDataFrame(rows, SCHEMA), lambda x: F.floor(x * 1024).cast("double"))
    found = exact_search.largest_products(vectors, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()
    wanted = [(i, rank, j, -s) for i, best in expected(rows, 100, 10, whole) for rank, (s, j) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == wanted


def test_curve_search_finds_nine_tenths(spark):
    rows = made_up_vectors()
    vectors = exact_search.usable(spark.createDataFrame(rows, SCHEMA)).filter(F.exists("vector", lambda x: x != 0))
    found = {(r["query_id"], r["vec_id"]) for r in curve_search.nearest_along_curves(vectors, F.col("vec_id") % 20 == 0, 20).collect()}
    wanted = {(i, j) for i, best in expected([r for r in rows if r[1] != [0.0] * 16], 20, 20) for _, j in best}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_curve_search_finds_long_vectors_elsewhere(spark):
    random = np.random.default_rng(1)
    # Made-up vectors in five directions, those of the last much longer than the others.
    towards = random.integers(0, 5, 3000)
    vectors = random.normal(size=(5, 64))[towards] + 0.3 * random.normal(size=(3000, 64))
    vectors[towards == 4] *= 30
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    found = curve_search.nearest_along_curves(exact_search.usable(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 20 == 0, 20)
    found = [(r["query_id"], r["rank"], r["vec_id"]) for r in found.orderBy("query_id", "rank").collect()]
    assert found == [(i, rank, j) for i, best in expected(rows, 20, 20) for rank, (_, j) in enumerate(best, 1)]


def test_repeated_rows_take_no_places(spark):
    rows = made_up_vectors(600)
    repeated = spark.createDataFrame(rows + rows[200:500] * 12, SCHEMA)
    found = exact_search.largest_products(exact_search.usable(repeated), F.col("vec_id") % 100 == 0, 10).collect()
    wanted = {(i, rank, j) for i, best in expected(rows, 100, 10) for rank, (_, j) in enumerate(best, 1)}
    assert len(found) == len(wanted) and {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i, _, j in wanted}


def test_no_vectors(spark):
    vectors = exact_search.usable(spark.createDataFrame([], SCHEMA))
    assert exact_search.largest_products(vectors, F.lit(True), 3).count() == 0
    assert curve_search.nearest_along_curves(vectors, F.lit(True), 3).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(curve_search.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
