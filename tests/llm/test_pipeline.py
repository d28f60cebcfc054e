"""The whole pipeline over stored documents: columns, order of effects, and clean documents kept."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
        if name != "mixing":
            assert max(Counter(r.doc_id for r in docs.select("doc_id").collect()).values()) == 1
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.packing(spark, docs, sf001)
    assert packed.where("piece = 0").count() == counts[-1]


def test_own_text_next_to_a_shared_passage_stays(spark):
    shared, own = " ".join(f"licence{i}" for i in range(40)), " ".join(f"own{i}" for i in range(12))
    texts = {1: f"{shared}\nfirst", 2: f"{own}\n{shared}", 3: shared, 4: f"{shared}\n\n{shared}", 5: "short"}
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert got == {1: (texts[1], len(texts[1])), 2: (own, len(own)), 5: ("short", 5)}
