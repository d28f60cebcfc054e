"""Token counts and encoded files against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelens.llm.token_counts import token_counts
from tablelens.llm.tokens import encode_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")

# Made up for the test: odd white space, special strings, marks that compose, other scripts.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "Hello, World's END... it's 2024!",
    "a<|endoftext|>b <|startoftext|> x<|endoftext|>",
    "é café ́x a b c \x1c d\x85e",
    "ΟΔΥΣΣΕΥΣ Σ ΑΣ İstanbul ŉ ſt ß ­",
    "漢字かな交じり文 мир 🙂🙂 ½ ² ª",
    "x" * 5000 + " " + "ab1!" * 900,
    "the the the\x0bthe\x0cthe\rthe",
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    alphabet = "aábcČdeÉß'!?.1 \n\t ́Σ<|>"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(80))) for _ in range(n)]


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_those_of_whole_texts():
    texts = ODD_TEXTS + random_texts(300)
    ids, starts = encode_texts(pa.array(texts), TOKENIZER)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected_ids(texts)


def test_token_counts(spark):
    texts = ODD_TEXTS + random_texts(50)
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, TOKENIZER, 100).collect()}
    want = {i: (len((t or "").encode()), len(ids), len(ids) > 100) for i, (t, ids) in enumerate(zip(texts, expected_ids(texts)))}
    assert got == want
    assert token_counts(docs.limit(0), TOKENIZER).count() == 0
