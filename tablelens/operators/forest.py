"""Random forests, grown level by level over all rows at once.

Every tree sees its own bootstrap sample, and every node chooses among a few features of its own. A
level of all trees is one pass over the rows, which counts them by tree, node, feature and bin. The
counts of a tree meet in one task, which finds the best splits; only these come back to the Spark driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator

import numpy as np
from pyspark import RDD

from tablelens.operators.boosting import BINS, MISSING, Block, BoostedTrees, Tree

# Rows and rows with a positive label are counted in one number: the first in units of ROW.
ROW = 2**31
# How often a row is in a bootstrap sample, for every value of 16 random bits (Poisson with mean 1).
TIMES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


class Forest(BoostedTrees):
    """A fitted forest as a pipeline stage: the mean share of positive labels in a row's leaves."""

    @staticmethod
    def chance_of(score: np.ndarray) -> np.ndarray:
        return np.clip(score, 0, 1)


def _sampled(key: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the sample of a tree; the same in every pass."""
    mixed = (key ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return TIMES[mixed >> np.uint64(48)]


def _count(block: Block, trees: list[Tree], offered: np.ndarray, fill: np.ndarray, fold: int | None, level: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each tree's sample by node, offered feature and bin."""
    kept = slice(None) if fold is None else np.flatnonzero(block.fold != fold)
    bins, key = block.bins[:, kept], block.key[kept]
    bins, worth = np.where(bins == MISSING, fill[:, None], bins).ravel(), ROW + block.label[kept].astype(float)
    for t, tree in enumerate(trees):
        times = _sampled(key, t)
        rows = np.flatnonzero(times)
        weight, node = times[rows] * worth[rows], np.zeros(len(rows), dtype=np.int64)
        starts, split = tree.feature * len(key), tree.split
        for _ in range(level):
            node = 2 * node + 1 + (bins.take(starts.take(node) + rows) > split.take(node))
        node -= 2**level - 1
        counts = np.empty((offered.shape[2], 2**level, BINS), dtype=np.int64)
        for found, features in zip(counts, offered[t].T):
            cell = node * BINS + bins.take((features * len(key)).take(node) + rows)
            found[:] = np.bincount(cell, weight, found.size).reshape(found.shape)
        yield t, counts


def _best_splits(counts: np.ndarray, offered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin of the split that leaves the least Gini impurity in every node, and the positive shares below it."""
    left = np.cumsum(counts.swapaxes(0, 1), axis=2)
    left = np.stack([left // ROW, left % ROW]).astype(float)
    whole = left[..., -1:]
    right = whole - left
    impurity = lambda s: s[1] * (s[0] - s[1]) / np.maximum(s[0], 1)
    gains = (impurity(whole) - impurity(left) - impurity(right)).reshape(len(offered), -1)
    nodes, best = np.arange(len(offered)), gains.argmax(axis=1)
    which, split = np.divmod(best, BINS)
    splits, share = gains[nodes, best] > 1e-9, lambda s: s[1] / np.maximum(s[0], 1)
    below = np.where(splits, share(left[:, nodes, which, split]), share(whole[:, :, 0, 0]))
    return offered[nodes, which], np.where(splits, split, BINS), np.column_stack([below, share(right[:, nodes, which, split])]).ravel()


def train_forest(state: RDD, features: list[str], cuts: list[list[float]], fill: np.ndarray, fold: int | None = None, trees: int = 100, depth: int = 8, seed: int = 17) -> Forest:
    """A forest of the rows outside ``fold``; None takes all. Absent values count as ``fill``.

    ``state`` and ``cuts`` come from :func:`tablelens.operators.boosting.binned`. Every node is offered
    the square root of the number of features, rounded up.
    """
    grown, tasks, random = [Tree.empty(depth) for _ in range(trees)], state.getNumPartitions(), np.random.default_rng(seed)
    for level in range(depth):
        order = random.permuted(np.tile(np.arange(len(features)), (trees, 2**level, 1)), axis=2)
        offered = order[..., : math.ceil(math.sqrt(len(features)))]

        def add_up(parts: Iterator[Block], level: int = level, offered: np.ndarray = offered) -> Iterator[tuple[int, np.ndarray]]:
            sums: dict[int, np.ndarray] = {}
            for block in Block.joined(parts):
                for t, found in _count(block, grown, offered, fill, fold, level):
                    sums[t] = sums[t] + found if t in sums else found
            return iter(sums.items())

        best = state.mapPartitions(add_up).reduceByKey(operator.add, min(tasks, trees)).map(lambda of, offered=offered: (of[0], _best_splits(of[1], offered[of[0]])))
        for t, (feature, split, shares) in best.collect():
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            grown[t].feature[nodes], grown[t].split[nodes] = feature, split
            if level == depth - 1:
                grown[t].value[:] = shares / trees
    return Forest.of(features, grown, cuts)
