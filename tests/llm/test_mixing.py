"""The mix meets its targets, and its copies are those of a plain running sum."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tablelens.llm.mixing import mix_sources, take_mix

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 97), "en", "big" if i % 3 else f"s{i % 5}", "x") for i in range(3000)]
    rows += [(9001, None, None, None, None), (9002, "a\x0bb c d", None, None, None), (9003, "solo", "en", "tiny", None)]
    rows += [(9003, "solo", "en", "tiny", None)]  # a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def expected_targets(sizes: Counter) -> dict:
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            free.discard(s)
    return target


def test_targets_and_copies(docs):
    words = Counter()
    for r in docs.collect():
        words[r.source] += len(re.findall(r"[^ \t-\r]+", r.text or ""))
    want = expected_targets(words)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, largest = Counter(), defaultdict(int)
    for r in rows:
        assert r.source_size == words[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source] + 1
    again = mix_sources(docs.repartition(3))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))


def test_taken_rows_are_whole_documents(docs):
    mix = mix_sources(docs)
    got = Counter((r.doc_id, r.text, r.source, r["size"]) for r in take_mix(docs, mix).collect())
    copies = Counter()
    for r in mix.collect():
        copies[r.doc_id] += r.copies
    assert sum(got.values()) == sum(copies.values())
    assert all(n == copies[key[0]] for key, n in got.items())
    assert take_mix(docs, mix).columns == docs.columns


def test_given_weights_and_empty_table(docs, spark):
    only = spark.createDataFrame([("big", 1)], "source string, weight int")
    assert {r.source for r in mix_sources(docs, only).collect() if r.copies} == {"big"}
    assert mix_sources(docs.limit(0)).count() == 0
