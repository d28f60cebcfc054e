"""Held-out accuracy of the quality score, and its behaviour without usable labels."""

from __future__ import annotations

import numpy as np

from tablelens.llm.quality_model import FEATURES, fit, quality_scores


def test_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert len(rows) > 40 and bad
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_interactions_are_learned():
    rng = np.random.default_rng(2)
    values = rng.random((4000, len(FEATURES)))
    labels = ((values[:, 1] > 0.5) ^ (values[:, 4] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert (4, 1) in model.pairs
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (1, "", 3.0), (2, "a " * 90_000, 3.0), (None, "x", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (2, 1), (7, 0)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).count() == 0
