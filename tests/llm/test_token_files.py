"""Packed token files: exact round trips of values and documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tablelens.llm.simple8b import block_starts, pack, unpack
from tablelens.llm.token_files import read_token_files, write_token_files
from tests.llm.test_tokens import ODD_TEXTS, TOKENIZER, expected_ids, pytestmark, random_texts  # noqa: F401


@pytest.mark.parametrize("top", [1, 2, 1 << 8, 1 << 16, 1 << 33, (1 << 64) - 1])
def test_values_round_trip(top):
    rng = np.random.default_rng(5)
    sizes = np.array([0, 1, 127, 128, 129, 0, 700, 3, 0])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values = rng.integers(0, top, starts[-1], dtype=np.uint64, endpoint=True)
    values[::7] = 0
    blocks = block_starts(starts)
    words, word_starts, escaped = pack(values, blocks)
    assert np.array_equal(unpack(words, word_starts, blocks, escaped), values)
    assert len(word_starts) == len(blocks)


def test_small_values_share_words():
    words, _, _ = pack(np.ones(120, dtype=np.uint64), np.array([0, 120]))
    assert len(words) == 2


def test_documents_round_trip(spark, tmp_dir):
    texts = ODD_TEXTS + random_texts(200)
    ids = [(i * 37) % 1009 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, words string").repartition(5)
    write_token_files(docs, f"{tmp_dir}/ids", TOKENIZER)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{tmp_dir}/ids").collect()}
    want, start = {}, 0
    for doc_id, tokens in sorted(zip(ids, expected_ids(texts))):
        data = np.array([*tokens, 2], dtype="<u4")
        want[doc_id] = (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    assert got == want


def test_empty_table(spark, tmp_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/none", TOKENIZER)
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0
