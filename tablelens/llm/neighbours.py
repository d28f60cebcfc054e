"""Nearest neighbours by inner product, searched in partitions learned from a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import checkpoint_root

SAMPLE = 8_192
GRAPH_NEIGHBOURS = 12
ROWS_PER_PARTITION = 2_000
BLOCK = 4_096
WANTED_RECALL = 0.95
TRIALS = 300
SEED = 31


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the k nearest other vectors for each one."""
    found = np.empty((len(vectors), k), dtype=np.int64)
    for a in range(0, len(vectors), 1024):
        scores = vectors[a : a + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        found[a : a + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for every node of the graph, of about equal size, with most edges inside parts.

    Starts from halves along the widest direction, again and again; then nodes move to the part
    of most of their neighbours as long as it has room.
    """
    label = np.zeros(len(vectors), dtype=np.int64)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, first, count = groups.pop()
        if count == 1:
            label[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ widest, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        groups += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    size, room = np.bincount(label, minlength=parts), int(1.15 * len(vectors) / parts) + 1
    for _ in range(8):
        moved = 0
        for i in range(len(vectors)):
            votes = np.bincount(label[graph[i]], minlength=parts)
            best = int(np.argmax(np.where(size < room, votes, -1)))
            if votes[best] > votes[label[i]]:
                size[label[i]] -= 1
                size[best] += 1
                label[i], moved = best, moved + 1
        if moved < len(vectors) // 200:
            break
    return label


@dataclass
class Router:
    """A linear classifier from vectors to parts, and how many parts a query should look in."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, best first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")[:, :count]

    @staticmethod
    def _inputs(vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([vectors / norms, np.ones((len(vectors), 1))])


def learn_router(vectors: np.ndarray, parts: int) -> Router:
    """Partition the sample's neighbour graph and learn the parts.

    The classifier learns where a vector's neighbours lie, not just its own part. Its router looks
    in all parts until :func:`probes_needed` has set their number.
    """
    dimension = vectors.shape[1]
    parts = max(1, min(parts, len(vectors) // 32))
    if parts == 1:
        return Router(np.zeros((dimension + 1, 1)), 1)
    graph = _nearest(vectors, GRAPH_NEIGHBOURS)
    label = balanced_parts(vectors, graph, parts)
    goal = np.zeros((len(vectors), parts))
    np.add.at(goal, (np.arange(len(vectors))[:, None], label[graph]), 1.0 / (GRAPH_NEIGHBOURS + 4))
    goal[np.arange(len(vectors)), label] += 4.0 / (GRAPH_NEIGHBOURS + 4)
    inputs = Router._inputs(vectors)
    weights, first, second = (np.zeros((dimension + 1, parts)) for _ in range(3))
    for step in range(1, 301):
        logits = inputs @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = inputs.T @ (chance - goal) / len(vectors)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Router(weights, parts)


def probes_needed(stored: DataFrame, trials: pd.DataFrame, router: Router, k: int) -> int:
    """How many parts to look in, so that ``trials`` find ``WANTED_RECALL`` of their true neighbours.

    One scan of all stored vectors finds the neighbours, with the k best per trial from each task.
    """
    if not len(trials):
        return 1
    ids, asked = trials["vec_id"].to_numpy(), np.array(trials["embedding"].tolist(), dtype=float)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), dtype=np.int64)
        for batch in batches:
            for a in range(0, len(batch), BLOCK):
                rows = batch.iloc[a : a + BLOCK]
                scores = asked @ np.stack(rows["embedding"]).T
                scores[ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
                scores, parts = np.hstack([best[0], scores]), np.hstack([best[1], np.broadcast_to(rows["part"].to_numpy(), (len(ids), len(rows)))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best = np.take_along_axis(scores, top, axis=1), np.take_along_axis(parts, top, axis=1)
        yield pd.DataFrame({"trial": np.repeat(np.arange(len(ids)), k), "score": best[0].ravel(), "part": best[1].ravel()})

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    found = stored.mapInPandas(scan, "trial int, score double, part int").where(F.col("score") > float("-inf"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("trial", "part").toPandas()
    if not len(found):
        return 1
    place = np.argsort(router.ranked(asked, router.probes), axis=1)
    return 1 + int(np.quantile(place[found["trial"], found["part"]], WANTED_RECALL, method="higher"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest of ``vectors`` found for each of ``queries``, both with ``vec_id, embedding``.

    Nearness is the inner product in double precision, summed in one fixed order, so equal
    vectors tie exactly; ties go to the smaller ``vec_id``. A query's own row is no candidate.

    The partitions are learned from up to ``SAMPLE`` vectors (those with the lowest hashed ids);
    every vector is then indexed in its most probable partition. Queries look in as many as up to
    ``TRIALS`` of them needed to find ``WANTED_RECALL`` of their true neighbours in the whole table. Partitions are cut into blocks of about ``BLOCK``
    vectors, and so are their queries: a vector repeated any number of times fills more blocks,
    not a larger one.

    Vectors that are null, zero, of another length than most, or that hold null or non-finite
    components take no part, nor do null ids. Returns ``query_id, rank, vec_id, score``.
    """
    checkpoint_root(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        other_than_zero = F.exists("embedding", lambda x: x != 0)
        return rows.where("vec_id is not null").where(sound & other_than_zero).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    count, length = vectors.agg(F.count("*"), F.mode(F.size("embedding"), True)).first()
    vectors, queries = (rows.where(F.size("embedding") == (length or 0)) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(SAMPLE).toPandas()
    router = learn_router(np.array(sample["embedding"].tolist(), dtype=float).reshape(len(sample), length or 0), round(count / ROWS_PER_PARTITION))

    def routed(rows: DataFrame, probes: int) -> DataFrame:
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(parts=list(router.ranked(np.stack(batch["embedding"]), probes)))

        found = rows.mapInPandas(route, "vec_id long, embedding array<double>, parts array<int>")
        return found.select("vec_id", "embedding", F.posexplode("parts").alias("turn", "part"))

    stored = routed(vectors, 1).checkpoint()
    # The queries with the highest hashed ids: on all but small tables none of them is in the sample.
    trials = queries.orderBy(F.desc(F.xxhash64("vec_id", F.lit(SEED))), "vec_id").limit(TRIALS).toPandas()
    router.probes = probes_needed(stored, trials, router, k)
    asked = routed(queries, router.probes).checkpoint()
    cuts = lambda rows, name: rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = F.broadcast(cuts(stored, "blocks").join(cuts(asked, "query_blocks"), "part"))  # one row per partition
    deal = lambda own, others: F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(own)
    place = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    candidates = stored.join(blocks, "part").select("part", place(F.col("blocks")).alias("block"), deal("query_block", "query_blocks"), "vec_id", "embedding")
    def search(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).T.copy()
            for query, vector, cutoff in zip(own["vec_id"], own["embedding"], own["cutoff"]):
                scores = np.zeros(len(ids))
                for value, column in zip(vector, matrix):
                    scores += value * column
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(ids) > k else -np.inf
                near = np.flatnonzero((scores >= max(least, cutoff)) & (scores > -np.inf))
                near = near[np.argsort(-scores[near], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": scores[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["part", "block", "query_block"]
        asking = asked.join(blocks, "part").select("part", deal("block", "blocks"), place(F.col("query_blocks")).alias("query_block"), "vec_id", "embedding", "cutoff")
        found = asking.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    # The most probable partition goes first; the others return only what reaches its k-th score.
    first = searched(asked.where("turn = 0").withColumn("cutoff", F.lit(float("-inf")))).checkpoint()
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    others = searched(asked.where("turn > 0").join(cutoffs, "vec_id", "left").fillna(float("-inf"), "cutoff"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = first.union(others).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
