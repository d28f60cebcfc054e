"""Gradient-boosted trees for many settings and folds at once.

Cross-validation needs a model for every fold and setting. Trained one by one, each level of each
tree is a Spark job of its own. Here all runs grow side by side: a tree level is one pass over the
rows, which adds up the gradients of every run by node, feature and bin. The sums of a run meet in
one task, which finds the best splits; only these come back to the Spark driver.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablelens.session import ROWS_PER_BLOCK, checkpoint_root, task_count

BINS = 32
MISSING = BINS  # the bin of absent values, after all others
PENALTY, LEAST_WEIGHT = 1.0, 1.0
# Gradients are added up as whole multiples of 1 / UNIT, so the order of the rows makes no difference.
UNIT = 2.0**30
ROUNDS_PER_CHECKPOINT = 25
BYTES_PER_PART = 200_000  # rows travel between Spark and Python fastest in small parts


@dataclass(frozen=True)
class Run:
    """Settings of one model. Rows of ``fold`` are left out of its training; None trains on all."""

    depth: int = 5
    rate: float = 0.1
    rounds: int = 20
    row_share: float = 1.0
    feature_share: float = 1.0
    fold: int | None = None


@dataclass
class Tree:
    """A full binary tree: node i has children 2i + 1 and 2i + 2. Rows up to the split's bin go left."""

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        return cls(np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, BINS, dtype=np.int64), np.zeros(2**depth))

    def place(self, bins: np.ndarray, fill: np.ndarray, depth: int) -> np.ndarray:
        """Where each row stands after ``depth`` levels, from the left; absent values count as ``fill``."""
        place = np.zeros(bins.shape[1], dtype=np.uint8 if depth <= 8 else np.uint32)
        for level in range(depth):
            right = np.zeros(len(place), dtype=bool)
            for i in range(2**level):
                feature, split = int(self.feature[2**level - 1 + i]), int(self.split[2**level - 1 + i])
                if split < BINS:
                    above = bins[feature] > split
                    if fill[feature] <= split:
                        above &= bins[feature] != MISSING
                    right |= above & (place == i)
            place = 2 * place + right
        return place


@dataclass
class Block:
    """Some rows: the bins by feature and row, the label, the fold, a random key, and each run's score so far."""

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    scores: np.ndarray

    def parts(self) -> Iterator[Block]:
        """The same rows in parts of about ``BYTES_PER_PART``."""
        size = max(1, BYTES_PER_PART // (len(self.bins) + 4 * len(self.scores) + 13))
        for a in range(0, len(self.label), size):
            b = slice(a, a + size)
            yield Block(self.bins[:, b], self.label[b], self.fold[b], self.key[b], self.scores[:, b])

    @classmethod
    def joined(cls, parts: Iterator[Block]) -> Iterator[Block]:
        """Parts put together to blocks of ``ROWS_PER_BLOCK`` rows or a little more."""
        waiting, size = [], 0
        for part in parts:
            waiting.append(part)
            size += len(part.label)
            if size >= ROWS_PER_BLOCK:
                yield cls._whole(waiting)
                waiting, size = [], 0
        if waiting:
            yield cls._whole(waiting)

    @classmethod
    def _whole(cls, parts: list[Block]) -> Block:
        return cls(*(np.concatenate([getattr(p, f.name) for p in parts], axis=-1) for f in fields(cls)))

    def drawn(self, turn: int, share: float) -> np.ndarray:
        """Whether each row takes part in a round; the same for all runs, and in every attempt of a task."""
        mixed = (self.key ^ np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(40)).astype(float) < share * 2**24


def _add_trees(parts: Iterator[Block], trees: dict[int, Tree], runs: list[Run], fills: dict) -> Iterator[Block]:
    for block in Block.joined(parts):
        for r, tree in trees.items():
            block.scores[r] += tree.value[tree.place(block.bins, fills[runs[r].fold], runs[r].depth)]
        yield from block.parts()


def _allowed(order: np.ndarray, run: Run) -> np.ndarray:
    """The features that a run may split on in a round, given their random order."""
    return np.flatnonzero(order < max(1, round(run.feature_share * len(order))))


def _sum_gradients(block: Block, trees: dict[int, Tree], runs: list[Run], fills: dict, level: int, turn: int, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Gradients and their weights of each growing run, summed by node, allowed feature and bin.

    Features are counted in pairs, by both bins at once, which takes half the passes over the rows.
    """
    width = BINS + 1
    for row_share, feature_share, fold in {(runs[r].row_share, runs[r].feature_share, runs[r].fold) for r in trees}:
        alike = [r for r in trees if (runs[r].row_share, runs[r].feature_share, runs[r].fold) == (row_share, feature_share, fold)]
        drawn = block.drawn(turn, row_share)
        rows = np.flatnonzero(drawn if fold is None else drawn & (block.fold != fold))
        features, fill = _allowed(order, runs[alike[0]]), fills[fold]
        bins, label = block.bins[:, rows], block.label[rows]
        pairs = [(i, min(i + 1, len(features) - 1)) for i in range(0, len(features), 2)]
        cells = [bins[features[i]].astype(np.int64) * width + bins[features[j]] for i, j in pairs]
        for r in alike:
            chance = 1 / (1 + np.exp(-block.scores[r][rows].astype(float)))
            weights = [np.rint((label - chance) * UNIT), np.rint(chance * (1 - chance) * UNIT)]
            node = trees[r].place(bins, fill, level).astype(np.int64) * width**2
            sums, at = np.empty((2, 2**level, len(features), width)), np.empty_like(node)
            for (i, j), cell in zip(pairs, cells):
                cell = np.add(cell, node, out=at) if level else cell
                for side, weight in zip(sums, weights):
                    both = np.bincount(cell, weight, 2**level * width**2).reshape(-1, width, width)
                    side[:, i], side[:, j] = both.sum(axis=2), both.sum(axis=1)
            sums[:, :, np.arange(len(features)), fill[features]] += sums[..., MISSING]
            yield r, sums[..., :BINS]


def _best_splits(sums: np.ndarray, run: Run, last: bool, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Feature and bin of the split that gains most, for every node of a level; on the last one also the leaves."""
    left = np.cumsum(sums, axis=3) / UNIT
    whole = left[..., -1:]
    right, gain = whole - left, lambda s: s[0] ** 2 / (s[1] + PENALTY)
    gains = gain(left) + gain(right) - gain(whole)
    gains[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
    flat = gains.reshape(len(gains), -1)
    best, nodes = flat.argmax(axis=1), np.arange(len(gains))
    feature, split = np.divmod(best, BINS)
    splits, leaves = flat[nodes, best] > 1e-9, None
    if last:
        value = lambda s: run.rate * s[0] / (s[1] + PENALTY)
        below = np.where(splits, value(left[:, nodes, feature, split]), value(whole[:, :, 0, 0]))
        leaves = np.column_stack([below, value(right[:, nodes, feature, split])]).ravel()
    return features[feature], np.where(splits, split, BINS), leaves


def _grow(state: RDD, trees: dict[int, Tree], runs: list[Run], fills: dict, level: int, turn: int, order: np.ndarray) -> None:
    """Add a level to every tree. One pass over the rows; the sums of a run are put together in one task."""

    def add_up(parts: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        sums: dict[int, np.ndarray] = {}
        for block in Block.joined(parts):
            for r, found in _sum_gradients(block, trees, runs, fills, level, turn, order):
                sums[r] = sums[r] + found if r in sums else found
        return iter(sums.items())

    sums, tasks = state.mapPartitions(add_up), state.getNumPartitions()
    if tasks > 1:
        sums = sums.reduceByKey(operator.add, min(tasks, len(trees)))
    best = sums.map(lambda of: (of[0], _best_splits(of[1], runs[of[0]], level == runs[of[0]].depth - 1, _allowed(order, runs[of[0]]))))
    for r, (feature, split, leaves) in best.collect():
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        trees[r].feature[nodes], trees[r].split[nodes] = feature, split
        if leaves is not None:
            trees[r].value[:] = leaves


def _blocks(rows: DataFrame, features: list[str], cuts: list[list[float]], runs: int) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features]
            bins = np.stack([np.where(np.isnan(x), MISSING, np.searchsorted(c, x)) for x, c in zip(columns, cuts)], axis=1).astype(np.uint8)
            parts = [bins, *(batch.column(c).to_numpy() for c in ("label", "fold", "key"))]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["bins", "label", "fold", "key"])

    def block(packed: Row) -> Iterator[Block]:
        bins, label, fold, key = (np.frombuffer(p, dtype=t) for p, t in zip(packed, (np.uint8, np.uint8, np.int32, np.uint64)))
        return Block(bins.reshape(len(label), -1).T, label, fold, key, np.zeros((runs, len(label)), dtype=np.float32)).parts()

    return rows.mapInArrow(pack, "bins binary, label binary, fold binary, key binary").rdd.flatMap(block)


def binned(rows: DataFrame, features: list[str], runs: int, seed: int) -> tuple[list[list[float]], RDD]:
    """Where each feature is cut into ``BINS`` bins (approximate quantiles), and the rows as parts of blocks.

    The rows are dealt evenly to the cores, however few files they come from.
    """
    spread = [i / BINS for i in range(1, BINS)]
    found = rows.agg(F.count("*").alias("__rows"), *[F.percentile_approx(F.col(f).cast("double"), spread, 10_000).alias(f) for f in features]).first()
    if not found["__rows"]:
        raise ValueError("there are no rows to train on")
    cuts = [sorted(set(found[f] or [0.0])) for f in features]
    keyed = rows.select(*[F.col(f).cast("double") for f in features], F.col("label").cast("byte"), F.col("fold").cast("int"), F.xxhash64("id", F.lit(seed)).alias("key"))
    dealt = keyed.repartition(task_count(rows.sparkSession, found["__rows"]))
    return cuts, _blocks(dealt, features, cuts, runs).persist(StorageLevel.MEMORY_AND_DISK)


def bins_of(values: list[float], cuts: list[list[float]]) -> np.ndarray:
    """The bin of one value per feature."""
    return np.array([np.searchsorted(c, x) for c, x in zip(cuts, values)], dtype=np.uint8)


def train_together(rows: DataFrame, features: list[str], runs: list[Run], fills: dict[int | None, list[float]], seed: int = 17) -> tuple[list[BoostedTrees], DataFrame]:
    """Train all ``runs`` on the same rows, and score each run's left-out fold.

    ``rows`` has the feature columns, ``label`` (0 or 1), ``fold`` and ``id``. Nulls take the value
    that ``fills`` has for the run's fold, in feature order. The scores of all runs stay with the
    rows, which are written to the checkpoint folder every ``ROUNDS_PER_CHECKPOINT`` rounds.

    Returns the models and a table ``run, score, label`` of the left-out rows.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    cuts, state = binned(rows, features, len(runs), seed)
    fill_bins = {fold: bins_of(fill, cuts) for fold, fill in fills.items()}
    before, done = None, [[] for _ in runs]
    for turn in range(max(run.rounds for run in runs)):
        trees = {r: Tree.empty(run.depth) for r, run in enumerate(runs) if turn < run.rounds}
        order = np.random.default_rng([seed, turn]).permutation(len(features))
        for level in range(max(runs[r].depth for r in trees)):
            growing = {r: tree for r, tree in trees.items() if level < runs[r].depth}
            _grow(state, growing, runs, fill_bins, level, turn, order)
            if before:
                before.unpersist()
                before = None
        before, state = state, state.mapPartitions(lambda parts, trees=trees: _add_trees(parts, trees, runs, fill_bins)).persist(StorageLevel.MEMORY_AND_DISK)
        if turn % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
            state.checkpoint()
        for r, tree in trees.items():
            done[r].append(tree)

    def left_out(block: Block) -> Iterator[tuple[int, list[float], list[float]]]:
        for r, run in enumerate(runs):
            own = block.fold == (-1 if run.fold is None else run.fold)
            yield r, block.scores[r][own].tolist(), block.label[own].astype(float).tolist()

    models = [BoostedTrees.of(features, trees, cuts) for trees in done]
    scored = spark.createDataFrame(state.flatMap(left_out), "run int, score array<double>, label array<double>", verifySchema=False)
    return models, scored.select("run", F.explode(F.arrays_zip("score", "label")).alias("row")).select("run", "row.*")


class BoostedTrees(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a pipeline stage: adds ``probability``, a vector of both classes' chances."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns, in model order", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "features, thresholds and leaf values of each tree, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, trees: str = "[]") -> None:
        super().__init__()
        self._set(inputCols=inputCols or [], trees=trees)

    @classmethod
    def of(cls, features: list[str], trees: list[Tree], cuts: list[list[float]]) -> BoostedTrees:
        above = [[*c, *[None] * (BINS + 1 - len(c))] for c in cuts]  # null: all rows go left
        stored = [[t.feature.tolist(), [above[f][s] for f, s in zip(t.feature, t.split)], t.value.round(9).tolist()] for t in trees]
        return cls(inputCols=list(features), trees=json.dumps(stored))

    @staticmethod
    def chance_of(score: np.ndarray) -> np.ndarray:
        """The chance of a positive label, given the sum of a row's leaf values."""
        return 1 / (1 + np.exp(-score))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [(np.array(f), np.array([np.inf if s is None else s for s in split]), np.array(v)) for f, split, v in json.loads(self.getOrDefault(self.trees))]

        chance_of = self.chance_of

        @F.pandas_udf("double")
        def positive(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float) for c in columns])
            score, rows = np.zeros(len(x)), np.arange(len(x))
            for feature, split, value in trees:
                node = np.zeros(len(x), dtype=np.int64)
                for _ in range(int(np.log2(len(value)))):
                    node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
                score += value[node - len(feature)]
            return pd.Series(chance_of(score))

        # Marked as if by chance, so that Spark keeps it in a step of its own and runs it once.
        chance = positive.asNondeterministic()(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)])
        scored = dataset.withColumn("__chance", chance)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("__chance"), "__chance"))).drop("__chance")
