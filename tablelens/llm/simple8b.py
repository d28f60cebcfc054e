"""Word-aligned packing of non-negative integers: each 64-bit word holds as many as fit.

The top four bits of a word select how many integers it holds, all of equal width; the other
60 bits hold them, the first one lowest. Lists are cut into blocks of ``BLOCK`` integers, and
every block starts a new word, so that blocks decode independently and at once. An integer
wider than 60 bits goes to a side list; selector 0 holds its place there.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128

# Integers per word for each selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = 60 // COUNTS
_POWERS = np.uint64(1) << np.arange(60, dtype=np.uint64)


def block_starts(starts: np.ndarray) -> np.ndarray:
    """Where the blocks of several lists start (with the end), given where the lists start."""
    blocks = -(-np.diff(starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    inner = np.arange(blocks.sum()) - np.repeat(first, blocks)
    return np.append(np.repeat(starts[:-1], blocks) + inner * BLOCK, starts[-1])


def pack(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, where each block's words start (with the end), and the escaped values.

    ``starts`` are the blocks' starts in ``values`` (with the end).
    """
    values = values.astype(np.uint64)
    sizes = np.diff(starts)
    n = len(sizes)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    wide = np.flatnonzero(values >> np.uint64(60))
    escaped, values[wide] = values[wide], np.arange(len(wide), dtype=np.uint64)
    widths = np.searchsorted(_POWERS, values, side="right").astype(np.uint8)
    widths[wide] = 61

    # One row per block; the columns past its end count as zero wide.
    row = np.repeat(np.arange(n), sizes)
    column = np.arange(len(values)) - np.repeat(starts[:-1], sizes)
    grid = np.zeros((n, BLOCK + 60), dtype=np.uint8)
    grid[row, column] = widths
    numbers = np.zeros((n, BLOCK + 60), dtype=np.uint64)
    numbers[row, column] = values

    selectors = np.zeros((n, BLOCK), dtype=np.uint8)
    widest, span = grid, 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        if count > span:
            widest = np.maximum(widest[:, : widest.shape[1] - (count - span)], widest[:, count - span :])
            span = count
        selectors[widest[:, :BLOCK] <= WIDTHS[selector]] = selector

    position = np.zeros(n, dtype=np.int64)
    taken: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    live = np.flatnonzero(sizes)
    while len(live):
        at = position[live]
        chosen = selectors[live, at]
        taken.append((live, at, chosen))
        position[live] = at + COUNTS[chosen]
        live = live[position[live] < sizes[live]]
    lengths = np.bincount(np.concatenate([t[0] for t in taken]), minlength=n)
    word_starts = np.concatenate([[0], np.cumsum(lengths)])
    words = np.zeros(word_starts[-1], dtype=np.uint64)
    place = np.concatenate([word_starts[t[0]] + step for step, t in enumerate(taken)])
    block, at, chosen = (np.concatenate([t[k] for t in taken]) for k in range(3))
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        payload = np.full(len(own), np.uint64(selector) << np.uint64(60))
        for k in range(COUNTS[selector]):
            payload |= numbers[block[own], at[own] + k] << np.uint64(k * (WIDTHS[selector] if selector else 0))
        words[place[own]] = payload
    return words, word_starts, escaped


def unpack(words: np.ndarray, word_starts: np.ndarray, starts: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given, for all blocks at once."""
    values = np.zeros(starts[-1] if len(starts) else 0, dtype=np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(word_starts) - 1), np.diff(word_starts))
    first = starts[:-1][block] + before - before[word_starts[:-1][block]]
    end = starts[1:][block]
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << (WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            here = own[first[own] + k < end[own]]
            part = (words[here] >> np.uint64(k * (WIDTHS[selector] if selector else 0))) & mask
            values[first[here] + k] = part if selector else escaped[part.astype(np.int64)]
    return values
