"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tablelens.llm import near_duplicates as module
from tablelens.llm.near_duplicates import keep_one_of_each, near_duplicates


def plain_groups(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_texts(seed: int) -> dict:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "a b", 6: "A\tb", 7: "É x", 8: "é x"}
    passage = [rng.choice(vocabulary) for _ in range(30)]
    while len(texts) < 420:
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 8, 12, 20, 60, 150]))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    hot = [rng.choice(vocabulary) for _ in range(120)]
    for _ in range(150):
        copy = list(hot)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize("words,percent,block", [(4, 85, 1000), (5, 80, 40)])
def test_groups(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(module, "BLOCK_DOCS", block)
    texts = made_up_texts(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words, percent).collect()}
    want = plain_groups(texts, words, percent)
    assert got == want
    if words == 5:
        kept = keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {g for _, g in want.values()}


@pytest.mark.parametrize("boundary", [0, 40, 200])
def test_any_boundary_finds_the_same_groups(spark, monkeypatch, boundary):
    monkeypatch.setattr(module, "_boundary", lambda sets, percent: boundary)
    texts = made_up_texts(9)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 5, 80).collect()}
    assert got == plain_groups(texts, 5, 80)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
