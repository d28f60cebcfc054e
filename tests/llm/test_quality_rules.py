"""Rule counts against a plain version for single texts, and verdicts against labels."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from tablelens.llm.quality_rules import BASE_RULES, RULES, _good_rows, keep_good_documents, order_rules, quality_verdicts


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\n", "a", "a b", "a b c", "a b c a b c", "x\nx\n x\nx ", "é ü\x0b漢字\x0c|<>\r\n"]
    texts += [" ".join(rng.choice("a b ç d# \n e f g".split(" ")) for _ in range(rng.randrange(300))) for _ in range(200)]
    texts.append("word " * 60_000)
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = quality_verdicts(docs).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows)
    kept = keep_good_documents(docs)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}
    assert kept.columns == docs.columns
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_order_keeps_every_rule(spark):
    docs = spark.createDataFrame([(i, "a " * 10) for i in range(20)], "doc_id long, text string")
    ordered = order_rules(docs, BASE_RULES + RULES)
    assert {r.name for r in ordered} == {r.name for r in BASE_RULES + RULES}


def test_labelled_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = quality_verdicts(docs).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_memory_of_a_large_batch():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(500)) for _ in range(2_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        kept = sum(map(len, _good_rows(iter([batch]), BASE_RULES + RULES)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert kept == len(texts)
    assert peak < 120e6
