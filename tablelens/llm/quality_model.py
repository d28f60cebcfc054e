"""A quality score for documents: an additive model of text features with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.quality_rules import Measures
from tablelens.llm.words import text_slices

MAX_LABELLED = 50_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
THRESHOLD = 0.3
SEED = 29

FEATURES = [
    "log_words", "word_length", "symbols", "exclamations", "capitals", "repeated_words", "repeated_lines", "digits", "stops", "lines",
]


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for every text, from its characters alone; an empty text gives zeros."""
    m = Measures(texts)
    raw, words = m.raw, np.maximum(1, m.n_words)
    digits = m._per_text((raw >= 48) & (raw <= 57))
    stops = m._per_text((raw == ord(".")) | (raw == ord("?")))
    lines = m._per_text(raw == 10)
    return np.column_stack([
        np.log1p(m.n_words), m.word_chars / words, m.n_symbols / words, m.n_exclamations / words,
        m.n_capitals / np.maximum(1, m.word_chars), m.n_repeat_words / words, m.n_dup_lines / words,
        digits / words, stops / words, lines / words,
    ])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table of scores for each feature and for each chosen pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1: the bins' scores added up."""
        bins = [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)]
        total = np.full(len(values), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[a], len(self.tables[a])), _coarse(bins[b], len(self.tables[b]))]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray, count: int) -> np.ndarray:
    return bins * PAIR_BINS // max(PAIR_BINS, count)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The step for every bin from a tree over the ordered bins, split where the gain is largest."""
    spans = [(0, len(gradient))]
    value = lambda a, b: gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    worth = lambda a, b: gradient[a:b].sum() ** 2 / (weight[a:b].sum() + 1.0)
    while len(spans) < leaves:
        cuts = [(worth(a, c) + worth(c, b) - worth(a, b), a, c, b) for a, b in spans for c in range(a + 1, b)]
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, a, c, b = max(cuts)
        spans.remove((a, b))
        spans += [(a, c), (c, b)]
    step = np.zeros(len(gradient))
    for a, b in spans:
        step[a:b] = value(a, b)
    return step


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, round after round, then do the same for pairs.

    The pairs are those whose joint bins explain most of what the single features leave over.
    With one label only, the model scores every text as that label's smoothed share.
    """
    n = len(labels)
    share = (labels.sum() + 1) / (n + 2)
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for k in range(len(FEATURES))]
    bins = [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(edges)]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], [], float(np.log(share / (1 - share))))
    if not n or labels.min() == labels.max():
        return model
    total = np.full(n, model.base)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            gradient, weight = left_over()
            step = RATE * _shallow_tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += step
            total += step[own]

    joint = {
        (a, b): _coarse(bins[a], len(edges[a]) + 1) * PAIR_BINS + _coarse(bins[b], len(edges[b]) + 1)
        for a in range(len(FEATURES)) for b in range(a)
    }
    gradient, weight = left_over()
    gain = lambda own: (np.bincount(own, gradient) ** 2 / (np.bincount(own, weight) + 1.0)).sum()
    model.pairs = sorted(joint, key=lambda pair: -gain(joint[pair]))[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 5):
        for pair, table in zip(model.pairs, model.pair_tables):
            gradient, weight = left_over()
            own = joint[pair]
            step = RATE * np.bincount(own, gradient, table.size) / (np.bincount(own, weight, table.size) + 1.0)
            table += step.reshape(table.shape)
            total += step[own]
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by the checksum of its id; these are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit the model to documents with a ``quality`` label that are not held out.

    Only their features reach the driver, for ``max_labelled`` rows at most: the ones with the
    lowest hashed ids, which is a fair sample when there are more labels than that.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out()).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id", "quality").limit(max_labelled)
    names = [f"f{k}" for k in range(len(FEATURES))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), *map(pa.array, features(batch["text"]).T)], names=["quality", *names])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
    rows = labelled.mapInArrow(measure, ", ".join(["quality int", *(f"{n} double" for n in names)])).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the same model whatever order the rows came in
    return fit(rows[names].to_numpy(dtype=float), rows["quality"].to_numpy(dtype=float))


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; the score rises with quality.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null text scores as an empty one;
    repeated rows are scored each; without labels, every score is one half; an empty table gives
    no rows.
    """
    model = train(docs, labels, max_labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.score(features(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all stored documents, learned from the stored labels."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
