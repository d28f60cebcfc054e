"""Recall against brute force, exact scores and order, and odd vectors."""

from __future__ import annotations

import numpy as np

from tablelens.llm.neighbours import nearest_vectors


def brute_force(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=float)
    found = {}
    for q in queries:
        scores = matrix @ np.array(vectors[q], dtype=float)
        order = [i for i in np.lexsort((ids, -scores.round(9))) if ids[i] != q][:k]
        found[q] = [int(ids[i]) for i in order]
    return found


def test_recall(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = {i: (centres[i % 40] + 0.6 * rng.normal(size=16)).tolist() for i in range(9000)}
    rows |= {i: centres[0].tolist() for i in range(9000, 9600)}  # one vector many times
    table = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], "vec_id long, embedding array<double>, part string")
    queries = [i for i in rows if i % 60 == 0]
    got: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 60 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - np.dot(rows[r.query_id], rows[r.vec_id])) < 1e-9
    want = brute_force(rows, queries, 10)
    assert set(got) == set(queries) and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in queries]) >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (20, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 20, -1.0), (20, 1, 1, -0.5), (20, 2, 2, -0.5), (20, 3, 0, -1.0)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
