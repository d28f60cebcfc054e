"""Ranked search for words: the best documents for every item, found with two trees of bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Items are searched in blocks of about so many distinct terms, each with passes of its own.
BLOCK_TERMS = 16_384
# Numbers held at once for a chunk of documents, and children of a node in either tree.
CHUNK = 8_000_000
FANOUT = 8

# ASCII letters and digits make terms, as does everything beyond ASCII.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
RESULT_SCHEMA = "item_id long, doc_id long, score long"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The term code of each term, the text it stands in, and the terms by code."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TO_TERMS))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, data], offset=texts.offset))
    coded = pc.dictionary_encode(split.flatten())
    terms, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = np.array([t != "" for t in terms], dtype=bool)[codes] if len(codes) else np.zeros(0, dtype=bool)
    return codes[real], text[real], terms


def _alike(weights: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows in an order that keeps those with common terms together."""
    if len(rows) <= FANOUT:
        return [rows]
    own = weights[rows].astype(float)
    own -= own.mean(axis=0)
    side = np.argsort(np.linalg.eigh(own @ own.T)[1][:, -1], kind="stable")
    return _alike(weights, rows[side[: len(rows) // 2]]) + _alike(weights, rows[side[len(rows) // 2 :]])


@dataclass
class ItemTree:
    """Items as the leaves of a tree; each node holds the largest weight of every term below it.

    ``levels[0]`` are the items. A node is a pair of arrays, its terms and their weights. The children of node i are nodes
    ``i * FANOUT`` and after of the level below.
    """

    ids: list
    terms: dict[str, int]
    levels: list[list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, items: list[tuple[int | None, list[str]]], terms: dict[str, int], weights: np.ndarray) -> ItemTree:
        table = np.zeros((len(items), len(terms)), dtype=np.int64)
        for row, (_, own) in zip(table, items):
            places = [terms[t] for t in own]
            row[places] = weights[places]
        order = np.concatenate(_alike(table, np.arange(len(items))))
        table, levels = table[order], []
        while True:
            levels.append([(np.flatnonzero(row), row[row > 0]) for row in table])
            if len(table) == 1:
                return cls([items[i][0] for i in order], terms, levels)
            table = np.maximum.reduceat(table, np.arange(0, len(table), FANOUT), axis=0)


class Best:
    """The k best documents of every item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.found = k, [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * items
        self.least = np.ones(items, dtype=np.int64)  # what a document must score to get in

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[item][0], scores]), np.concatenate([self.found[item][1], ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]


def search_chunk(tree: ItemTree, impacts: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer a chunk of documents to all items, passing over pairs of nodes that can't matter.

    ``impacts`` has a row for each term and a column for each document. The documents become
    leaves too, those closest to the same items side by side, and a node holds the largest impact
    of each term. The product of two nodes bounds all scores between their leaves; where it
    stays under the weakest k-th score of the node's items, the whole batch is passed over.
    """
    top = len(tree.levels) - 1
    groups = tree.levels[max(0, top - 1)]
    closest = np.argmax([weights @ impacts[terms] for terms, weights in groups], axis=0)
    order = np.lexsort((impacts.max(axis=0), closest))
    maxima, ids = [impacts[:, order]], ids[order]
    for _ in range(top):
        maxima.append(np.maximum.reduceat(maxima[-1], np.arange(0, maxima[-1].shape[1], FANOUT), axis=1))

    def descend(level: int, node: int, docs: np.ndarray) -> None:
        terms, weights = tree.levels[level][node]
        bounds = weights @ maxima[level][np.ix_(terms, docs)]
        first, last = node * FANOUT**level, (node + 1) * FANOUT**level
        near = bounds >= best.least[first:last].min()
        docs = docs[near]
        if level == 0 and len(docs):
            best.add(node, bounds[near], ids[docs])
        elif len(docs):
            below = (docs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            below = below[below < maxima[level - 1].shape[1]]
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(tree.levels[level - 1]))):
                descend(level - 1, child, below)

    descend(top, 0, np.arange(maxima[top].shape[1]))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    """Items with their distinct terms, in blocks of about ``BLOCK_TERMS`` terms."""
    texts = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    block, terms = [], set()
    for row in texts.orderBy("item_id").toLocalIterator():
        own = split_terms(pa.array([row.text]))[2]
        block.append((row.item_id, [t for t in own if t]))
        terms.update(block[-1][1])
        if len(terms) >= BLOCK_TERMS:
            yield block
            block, terms = [], set()
    if terms:
        yield block


def _statistics(docs: DataFrame, terms: dict[str, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            codes, text, own = split_terms(batch.column("text"))
            place = np.array([terms.get(t, -1) for t in own] or [-1])[codes]
            pairs = np.unique(text[place >= 0] * len(terms) + place[place >= 0])
            held[:-2] += np.bincount(pairs % len(terms), minlength=len(terms))
            held[-2:] += len(np.unique(text)), len(codes)
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], names=["place", "n"])

    sums = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(terms) + 2, dtype=np.int64)
    held[sums["place"]] = sums["n"]
    return int(held[-2]), int(held[-1]), held[:-2]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (``doc_id``, ``text``) that score highest for every item (``item_id``, ``text``).

    A shared term scores more the rarer it is among the documents, the more often the document
    has it, and the shorter the document is; all in whole numbers. Equal scores go by ascending
    ``doc_id``; documents that share no term of weight aren't listed, so an item may have fewer
    than k rows or none.

    Null and empty texts have no terms. Repeated documents each take a place. Rows without a
    ``doc_id`` count among the documents but can't be found. Items that share an ``item_id``,
    null included, are one item with all their terms, each counted once.

    Items are read in blocks of a bounded number of terms. Each takes two passes over the
    documents, one to count and one to search, and no shuffle but of counts and of the best k
    of each task. Returns ``item_id, rank, doc_id, score``.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], RESULT_SCHEMA)
    for items_of_block in _blocks(items):
        terms = {t: i for i, t in enumerate(sorted({t for _, own in items_of_block for t in own}))}
        documents, length, held = _statistics(docs, terms)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
        tree = spark.sparkContext.broadcast(ItemTree.of(items_of_block, terms, weights))

        def search(batches: Iterator[pa.RecordBatch], shared=tree, documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            tree = shared.value
            best, size = Best(len(tree.ids), k), len(tree.terms)
            for batch in batches:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                codes, text, own = split_terms(batch.column("text"))
                share = 10 + 90 * np.bincount(text, minlength=len(ids)) * documents // max(1, length)
                place = np.array([tree.terms.get(t, -1) for t in own] or [-1])[codes]
                pairs, times = np.unique(text[place >= 0] * size + place[place >= 0], return_counts=True)
                text, place = np.divmod(pairs, size)
                impact = 1_000_000_000 * times // (1000 * times + 8 * share[text])
                step = max(FANOUT, CHUNK // size)
                for first in range(0, len(ids), step):
                    a, b = np.searchsorted(text, [first, first + step])
                    impacts = np.zeros((size, min(step, len(ids) - first)), dtype=np.int64)
                    impacts[place[a:b], text[a:b] - first] = impact[a:b]
                    search_chunk(tree, impacts, ids[first : first + step], best)
            items, scores, docs = ([x for x in column] for column in zip(*[(i, s, d) for i, (ss, ds) in zip(tree.ids, best.found) for s, d in zip(ss.tolist(), ds.tolist())] or [(None, 0, 0)]))
            rows = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (items, docs, scores)], names=["item_id", "doc_id", "score"])
            yield rows.filter(pc.greater(rows.column("score"), 0))

        known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        found = found.union(known.mapInArrow(search, RESULT_SCHEMA))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored documents that score highest for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
