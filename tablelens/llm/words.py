"""Words and word shingles of whole batches of texts, computed on the UTF-8 bytes with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Every function takes an Arrow string array; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

_EMPTY, _LINE_FEED = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs stay equal and others look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches holding about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a line feed after each, and where each text starts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, _EMPTY, _LINE_FEED)
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a byte array that ends with white space."""
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    return edges[0::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; equal bytes give equal hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    longest = len(raw)
    powers = np.full(longest + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(longest + 1, _INVERSE, dtype=np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(longest + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and the index of each text's first word (with the end).

    ``lower`` maps A-Z to a-z first and leaves other letters as they are.
    """
    raw, text_starts = text_bytes(texts)
    if lower:
        raw = _LOWER[raw]
    starts, ends = word_spans(raw)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive words; windows run across texts too."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += mix(words[k : k + count] + np.uint64(_SHINGLE_FACTORS[k % 5])) * np.uint64(_SHINGLE_FACTORS[k % 5] + 2 * k)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of every text, ascending; a text with fewer words is one shingle."""
    words, firsts = word_hashes(texts, lower=True)
    windows = shingle_hashes(words, size)
    sets = []
    for start, stop in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if stop - start >= size:
            sets.append(np.unique(windows[start : stop - size + 1]))
        elif stop > start:
            sets.append(mix(shingle_hashes(words[start:stop], stop - start) + np.uint64(stop - start)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
