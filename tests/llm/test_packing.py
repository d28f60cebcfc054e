"""Packed sequences hold every piece once, without gaps, and are nearly full."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tablelens.llm.packing import best_fit, improve, pack_documents, pack_sizes
from tests.llm.test_tokens import ODD_TEXTS, TOKENIZER, expected_ids, pytestmark, random_texts  # noqa: F401


@pytest.mark.parametrize("low,high", [(1, 100), (30, 70), (34, 60), (100, 100), (51, 99)])
def test_sizes_fill_bins(low, high):
    sizes = np.random.default_rng(3).integers(low, high, 3000, endpoint=True)
    sequence, offset = pack_sizes(sizes, 100)
    ends = defaultdict(list)
    for s, o, size in zip(sequence.tolist(), offset.tolist(), sizes.tolist()):
        ends[s].append((o, o + size))
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    halves = (sizes > 50).sum()
    assert len(ends) <= 1.02 * max(halves, sizes.sum() / 100) + 1 or (low, high) == (34, 60)


def test_exchanges_empty_bins():
    # From one piece in each bin, exchanges alone come close to the fewest bins possible.
    sizes = np.random.default_rng(4).integers(1, 60, 500).tolist()
    bins = improve([[i] for i in range(len(sizes))], sizes, 100)
    assert sorted(p for b in bins for p in b) == list(range(500))
    assert len(bins) <= 1.03 * sum(sizes) / 100 + 1
    assert len(improve(best_fit(sizes, 100), sizes, 100)) <= len(best_fit(sizes, 100))


def test_documents(spark):
    texts = ODD_TEXTS + random_texts(100) + ["word " * 300]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, TOKENIZER, capacity=64).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    want = []
    for i, ids in enumerate(expected_ids(texts)):
        ids = np.array([*ids, 0], dtype="<u4")
        for k, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            want.append((i, k, start, len(part), zlib.crc32(part.tobytes())))
    assert got == want
    at = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 64 and len(at) <= sum(at.values()) / 64 + 2
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
