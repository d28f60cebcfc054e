"""Repeated passages go from later documents and nothing else changes."""

from __future__ import annotations

import random

from tablelens.llm.passages import remove_repeated_passages


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(words))


def test_passages(spark):
    rng = random.Random(1)
    long_line = sentence(rng, 60)
    passage = "\n".join([sentence(rng, 30), sentence(rng, 12), sentence(rng, 15), sentence(rng, 40)])
    short = "All rights reserved."
    own = [[sentence(rng, 20) for _ in range(4)] for _ in range(8)]
    texts = {
        1: "\n".join([own[0][0], long_line, *own[0][1:], short]),
        2: "\n".join([*own[1], long_line]),
        3: "\n".join([own[2][0], passage, own[2][1], short]),
        4: "\n".join([passage, *own[3]]),
        5: "\n".join([*own[4], "", "\x01", "\x01b", short, ""]),
        6: long_line,
        7: None,
        8: "",
        9: "\n".join([long_line, "é 🙂", long_line]),
    }
    rows = [(i, t, "x", -1) for i, t in texts.items()] + [(None, long_line, "x", -1), (1, texts[1], "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, n_removed int").repartition(3)
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    got = {}
    for r in result.collect():
        got.setdefault(r.doc_id, []).append((r.text, r.n_removed))
    assert got[1] == [(texts[1], 0)] * 2
    assert got[2] == [("\n".join(own[1]), 1)]
    assert got[3] == [(texts[3], 0)]
    # The long lines of the passage go for sure, the short ones between them as one run.
    assert got[4][0][0].endswith("\n".join(own[3])) and len(got[4][0][0].split()) < 80 + 30
    assert got[5] == [(texts[5], 0)]
    assert got[6] == [("", 1)] and got[7] == [(None, 0)] and got[8] == [("", 0)]
    assert got[9] == [("é 🙂", 2)]
    assert got[None] == [(long_line, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_hot_passage_and_many_lines(spark):
    rng = random.Random(2)
    passage = sentence(rng, 55)
    rows = [(i, f"{sentence(rng, 9)}\n{passage}\n{i}") for i in range(500)] + [(900, "a\n" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert got[900] == "a\n" * 30_000 or len(got[900]) < 60_000
    assert sum(passage in t for t in got.values()) == 1 and passage in got[0]


def test_passages_of_short_lines(spark):
    rng = random.Random(3)
    passages = [[sentence(rng, words) for _ in range(lines)] for lines, words in [(6, 9), (3, 20), (20, 9), (5, 5), (4, 6)] * 4]
    passages.append([sentence(rng, 3), sentence(rng, 30), "", sentence(rng, 4)])
    texts, want = {}, {}
    for i, passage in enumerate(passages):
        for doc_id in (i, 100 + i, 200 + i):
            before, after = ([sentence(rng, 7) for _ in range(3)] for _ in range(2))
            texts[doc_id] = "\n".join([*before, *passage, *after])
            short = sum(len(line.split()) for line in passage) < 25
            want[doc_id] = (texts[doc_id], 0) if doc_id < 100 or short else ("\n".join(before + after), len(passage))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()} == want


def test_passage_repeated_within_a_text(spark):
    rng = random.Random(4)
    verse, other = [sentence(rng, 9) for _ in range(4)], [sentence(rng, 9) for _ in range(4)]
    rows = [(1, "\n".join([*verse, "é", *verse, "🙂"])), (2, "la\n" * 40), (3, "\n".join(other)), (3, "\n".join(verse))]
    got = [tuple(r) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == sorted([(1, "\n".join([*verse, "é", "🙂"]), 4), (2, "la\n" * 25, 15), (3, "\n".join(other), 0), (3, "", 4)])
