"""Nearest neighbours against all inner products."""

import numpy as np

from ordermart.llm import vector_search
from ordermart.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 24)).astype(np.float32)
    vectors[100:300] = vectors[100]  # a large group of copies, so that many scores are equal
    odd = [(900, None), (920, []), (940, [0.0] * 24), (960, [float("nan")] * 24), (980, [None] * 24), (1000, [float("inf")] * 24), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + [(*r, "") for r in odd], SCHEMA)
    found = {}
    for r in nearest(rows, rows.where("vec_id % 20 = 0"), 9).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    assert sorted(found) == list(range(0, 700, 20))
    for query, got in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        wanted = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:9]
        assert [(rank, i) for rank, i, _ in got] == list(enumerate(wanted, 1))
        assert np.allclose([s for *_, s in got], scores[wanted], rtol=1e-12)


def test_few_and_no_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.5, 0.5], ""), (2, [-1.0, 0.0], ""), (3, [1.0], "")], SCHEMA)
    assert [tuple(r) for r in nearest(rows, rows.where("vec_id = 0"), 20).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(rows.limit(0), rows.limit(0), 20).collect() == []


def test_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ASKED", 2)  # several blocks of queries
    monkeypatch.setattr(vector_search, "GROUP", 7)
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(40, 4)))], SCHEMA)
    order = lambda rows: list(map(tuple, nearest(rows, rows.where("vec_id % 5 = 0"), 6).orderBy("query_id", "rank").collect()))
    once = order(rows)
    assert len(once) == 8 * 6 and order(rows.union(rows).union(rows.where("vec_id < 10"))) == once
