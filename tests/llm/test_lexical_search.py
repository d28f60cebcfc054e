"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tablelens.llm import lexical_search
from tablelens.llm.lexical_search import rank_documents, run_lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    documents, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms_of(text))
    found = []
    for item, terms in wanted.items():
        scores = []
        for doc, c in counted:
            share = 10 + 90 * sum(c.values()) * documents // max(1, length)
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * share)) for t in terms if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def search(spark, docs, items, k=10):
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string").repartition(3)
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    return sorted(map(tuple, rank_documents(docs, items, k).collect()), key=str)


@pytest.mark.parametrize("sizes", [(16_384, 8_000_000), (60, 2_000)])
def test_matches_plain_version(spark, monkeypatch, sizes):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", sizes[0])
    monkeypatch.setattr(lexical_search, "CHUNK", sizes[1])
    draw = random.Random(7)
    words = [f"w{i}" for i in range(120)] + ["É", "ÉA", "日本", "x\x85y", "A1"]
    text = lambda n: "".join(draw.choice(words)[: draw.choice([2, 9])] + draw.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40, 300]))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # one text many times
    docs += [docs[5], docs[5], (None, docs[6][1]), (2000, None), (2001, ""), (2002, " .,;"), (2003, text(20_000))]
    items = [(i, text(12)) for i in range(80)] + [(3, "w1 w2"), (90, None), (91, "..."), (92, "nowhere"), (None, "w5 É")]
    assert search(spark, docs, items) == plain(docs, items, 10)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a b")]) == []
    assert search(spark, [(1, "a b")], []) == []


def test_stored_documents(spark, sf001):
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]
    found = sorted(map(tuple, run_lexical_search(spark, sf001).collect()), key=str)
    assert found == plain(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
