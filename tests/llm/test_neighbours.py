import math

import numpy as np
import pytest

from marketlens.llm import neighbours
from marketlens.llm.neighbours import SortedLists, nearest_vectors, neighbour_report
from marketlens.llm.tables import corpus_table
from tests.conftest import data_dir


def plain_search(rows, every=50, k=5):
    """All inner products, for ids with their embeddings."""
    vectors = {i: [math.floor(256 * float(x)) for x in e] for i, e in rows
               if e is not None and all(x is not None and math.isfinite(x) for x in e)}
    found = set()
    for q in vectors:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i)
                            for i, v in vectors.items() if i != q)
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("sizes", [(8192, 2048), (70, 3)])
def test_report_equals_all_inner_products(spark, monkeypatch, sizes):
    monkeypatch.setattr(neighbours, "VECTORS_PER_GROUP", sizes[0])
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", sizes[1])
    root = data_dir("sf0.001")
    rows = corpus_table(spark, root, "embeddings").select("vec_id", "embedding").collect()
    assert set(map(tuple, neighbour_report(spark, root).collect())) == plain_search(rows)


def test_lists_with_ties_zeros_and_small_groups():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 6, 7, 300):
        vectors = rng.integers(-2, 3, (n, 4))
        lists = SortedLists(rng.permutation(n), vectors)
        queries = vectors[:40].copy()
        queries[0] = 0
        for q, ids, got in lists.best(lists.ids[:40], queries, 5):
            query = queries[np.flatnonzero(lists.ids == q)[0]]
            scores = sorted((-int(v @ query), i) for i, v in zip(lists.ids, vectors) if i != q)[:5]
            assert list(zip((-got).tolist(), ids.tolist())) == scores


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (50, [1.0, 0.5]),
            (5, [-1.0, 0.25]), (None, [1.0, 1.0]), (6, [9e6, 0.0]), (7, [2.0**30, -2.0**20]), (100, [2.0**16, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {tuple(r) for r in neighbour_report(spark, str(tmp_path)).collect()}
    assert got == plain_search([r for r in rows if r[0] is not None])
    empty = table.limit(0).withColumnRenamed("embedding", "vector")
    assert nearest_vectors(empty, empty, 5).count() == 0


def test_scores_beyond_a_long_become_the_nearest_one():
    lists = SortedLists(np.array([1, 2, 3]), np.array([[2**62, 0], [-2**62, 5], [1, 1]]))
    (_, ids, scores), = lists.best(np.array([9]), np.array([[4, 1]]), 3)
    assert ids.tolist() == [1, 3, 2] and scores.tolist() == [2**63 - 1, 5, -2**63]


def test_reading_stops_early_where_the_data_allow_it():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (6400, 4))
    vectors[:5] *= 100
    lists = SortedLists(np.arange(6400), vectors)
    lists.best(np.array([-1]), np.array([[3, -2, 4, 1]]), 3)
    assert lists.entries_read <= vectors.size / 8
