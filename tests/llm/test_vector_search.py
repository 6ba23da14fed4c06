"""Top-k search against scoring everything."""

from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import vector_search


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)


def test_many_blocks_in_any_order_match_scoring_everything(spark, small_blocks):
    rng = np.random.default_rng(4)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(600, 16)))]
    rows += [(1000 + k, rows[50][1]) for k in range(200)]  # many copies of one vector
    rows += [(2000, [0.0] * 16), (2050, [1.0] * 3), (2100, [1e6] * 16)]
    x = {i: np.floor(256 * np.pad(np.array(v), (0, 16 - len(v)))).astype(np.int64) for i, v in rows}
    want = {q: [(i, -s) for s, i in sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]] for q in x if q % 50 == 0}
    for order in (rows, rows[::-1]):
        vectors = vector_search.quantised(spark.createDataFrame(order, "vec_id long, embedding array<double>").repartition(7))
        got = defaultdict(list)
        for r in sorted(vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()):
            got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert got == want


def test_repeated_rows_unusable_vectors_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [9.0, 9.0])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = [tuple(r) for r in vector_search.top_inner_products(vectors, vectors.where("vec_id = 1")).collect()]
    assert sorted(found) == [(1, 1, 2, 256 * 128), (1, 2, 2, 256 * 128)]
    assert vector_search.top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert vector_search.top_inner_products(vectors.limit(0), vectors).count() == 0
