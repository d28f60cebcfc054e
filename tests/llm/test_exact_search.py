"""Exact search against plain integer arithmetic over all pairs."""

from __future__ import annotations

import random

import pytest

from tablelens.llm import exact_search
from tablelens.llm.exact_search import highest_products, run_exact_search

SCHEMA = "vec_id long, values array<long>, block string"


def plain(vectors, queries, k):
    found = {}
    for q, wanted in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for i, v in vectors.items() if i != q)[:k]
        found |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return found


def search(spark, rows, queries, k):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    asked = spark.createDataFrame([(i, v, "x") for i, v in queries], SCHEMA)
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in highest_products(table, asked, k).collect()}


@pytest.mark.parametrize("length", [1, 7])
def test_matches_plain_version(spark, monkeypatch, length):
    monkeypatch.setattr(exact_search, "BLOCK", 50)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    draw = random.Random(length)
    vectors = {i: [draw.randint(-40, 40) for _ in range(length)] for i in range(300)}
    vectors |= {i: [9] * length for i in range(300, 400)}  # one vector many times
    queries = {i: vectors[i] for i in range(0, 400, 10)}
    rows = [*vectors.items(), *list(vectors.items())[:20], (None, [1] * length), (900, None), (901, [None] * length), (902, [1] * 9)]
    assert search(spark, rows, list(queries.items()), 5) == plain(vectors, queries, 5)


def test_few_rows_and_large_values(spark):
    big = 1 << 31
    vectors = {1: [big, 1], 2: [big, 2], 3: [-big, 3], 4: [0, 0]}
    assert search(spark, list(vectors.items()), list(vectors.items()), 5) == plain(vectors, vectors, 5)
    assert search(spark, [], [], 5) == {}


def test_stored_vectors(spark, sf001):
    rows = {r.vec_id: [int(x * 256 // 1) for x in r.embedding] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").where("size(embedding) = 64").collect()}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in run_exact_search(spark, sf001).collect()}
    assert found == plain(rows, {i: v for i, v in rows.items() if i % 50 == 0}, 5)
