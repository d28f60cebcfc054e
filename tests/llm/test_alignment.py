"""Token alignment against a plain version that encodes whole texts and compares every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablelens.llm import alignment
from tablelens.llm.alignment import align_tokenizers
from tablelens.llm.tokens import _byte_alphabet

# Texts made up for the test.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    " two  spaces,\n\n  a line\tand \r\n an end ",
    "don't <|endoftext|> <s> <0x41> 12345 naïve façade 東京タワー 🙂🙂",
    "a▁b can't be given back",
    "x \n\n y 　 z w \x1c \x85 q",
    "   ",
    "\n",
    "",
    None,
    "0.5%" * 3000,
]


def plain(texts, byte_level, pieces):
    """Expected rows, from whole texts."""
    a_side, b_side = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_side.encode_special_tokens = True
    value = {c: b for b, c in _byte_alphabet().items()}
    docs = []
    for text in texts:
        spans = {"a": [], "b": []}
        if text:
            a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
            a_bytes = [bytes(value[c] for c in a_side.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.id_to_piece(i)]]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                for side, ids, parts in (("a", a, a_bytes), ("b", b, b_bytes)):
                    at = 0
                    for i, part in zip(ids, parts):
                        spans[side].append((i, at, at + len(part)))
                        at += len(part)
        a, b = spans["a"], spans["b"]
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        inside = lambda side, x, y: ",".join(str(i) for i, start, end in side if x <= start and end <= y)
        groups = ";".join(f"{inside(a, x, y)}|{inside(b, x, y)}" for x, y in zip([0, *cuts], cuts))
        links = [(i, j) for i, x, y in a for j, s, e in b if x < e and s < y]
        docs.append((len(a), len(b), len(cuts), links, groups))
    held = Counter(pair for doc in docs for pair in set(doc[3]))
    most = {i: max(n for (x, _), n in held.items() if x == i) for i, _ in held}
    return [(a, b, n, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), groups) for a, b, n, links, groups in docs]


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.mark.parametrize("bag_bytes", [60, alignment.BAG_BYTES])
def test_matches_plain_version(spark, files, monkeypatch, bag_bytes):
    monkeypatch.setattr(alignment, "BAG_BYTES", bag_bytes)
    texts = [t if t is None else t[:1200] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bag string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, *files)


def test_long_text_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, TEXTS[-1])], "doc_id long, text string")
    row = align_tokenizers(docs, *files).first()
    assert row.n_groups > 3000 and row.n_links >= max(row.n_a, row.n_b)
    assert align_tokenizers(docs.limit(0), *files).count() == 0
