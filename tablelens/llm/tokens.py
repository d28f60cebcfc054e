"""Encoding whole batches of texts with a tokenizer that drops white space, one word at a time.

When white space is dropped, the ids of a text are those of its words in turn, so each distinct
word is encoded once and its ids are looked up for every occurrence. Tokenizers are files for the
``tokenizers`` library; they are loaded once per Python worker.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

MAX_CACHED = 300_000

# Letters, digits and marks that normalisation leaves as they are, apart from case.
_PLAIN = re.compile("[!-~¡-¬®-įı-ſ]+")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of single words, kept for later batches up to ``MAX_CACHED`` words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        whole, parts = self._encode(["a b.\n c", "a", "b.", "c"])[0], self._encode(["a", "b.", "c"])
        if whole != b"".join(parts):
            raise ValueError(f"{path}: its tokens depend on white space, so words can't be encoded one by one")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern = None if any(s.isalpha() for s in self.special) else self._split_pattern()
        self.alphabet = _byte_alphabet()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _split_pattern(self) -> regex.Pattern | None:
        """The tokenizer's own split pattern if it lower-cases, splits by it and maps bytes; else None."""
        steps = json.loads(self.tokenizer.to_str())
        normal = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
        split = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        if normal != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in split] != ["Split", "ByteLevel"]:
            return None
        if split[0]["behavior"] != "Removed" or not split[0]["invert"] or split[1]["use_regex"] or split[1]["add_prefix_space"]:
            return None
        return regex.compile(split[0]["pattern"]["Regex"])

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.alphabet)
            ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.isalpha()
        if self.pattern is None or not (letters and word.isascii() or _PLAIN.fullmatch(word)):
            return self._encode([word])[0]
        if letters:
            return self._piece(word.lower())
        if any(s in word for s in self.special):
            return self._encode([word])[0]
        return b"".join(map(self._piece, self.pattern.findall(word.lower())))

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        if len(self.words) > MAX_CACHED:
            self.words.clear()
        if len(self.pieces) > MAX_CACHED:
            self.pieces.clear()
        known, found = self.words, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word(word)
            found.append(ids)
        return found


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The code of every word, the index of each text's first word (with the end), and the words by code."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = pc.dictionary_encode(split.flatten())
    return coded.indices.to_numpy(zero_copy_only=False), firsts, coded.dictionary.to_pylist()


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in one array, and where each text's ids start (with the end)."""
    codes, firsts, words = distinct_words(texts)
    encoded = word_encoder(path).encode(words)
    pool = np.frombuffer(b"".join(encoded), dtype="<u4")
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
    pool_starts = np.cumsum(sizes) - sizes
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    index = np.repeat(pool_starts[codes] - ends[:-1], counts) + np.arange(ends[-1])
    return pool[index], ends[firsts]


def with_end_token(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
