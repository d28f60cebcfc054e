"""Exact search for the highest inner products of whole-number vectors, by a uniform threshold."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.session import checkpoint_root

# The components are dealt to so many lists. A total of t needs a share of t / LISTS in one of them.
LISTS = 2
BLOCK = 4_096
QUERY_BLOCK = 2_048
ROWS_AT_ONCE = 256
LOWEST = -(1 << 63)


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, sorted by id."""
    ids = rows.column("vec_id").to_numpy()
    values = rows.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], values[order]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, held within 64 bits."""
    if a.shape[1] == 0:
        return np.zeros((len(a), len(b)))
    most = [np.abs(x.astype(float)).max(initial=0) for x in (a, b)]
    if most[0] * most[1] * a.shape[1] < 1 << 52:
        return a.astype(float) @ b.T.astype(float)
    return np.clip(a.astype(object) @ b.T.astype(object), LOWEST, -LOWEST - 1)


def _leaders(scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries reach their row's k-th highest score; ties all do."""
    return scores >= np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.ones(scores.shape, dtype=bool)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly, in three phases.

    Both tables have ``vec_id`` and ``values``, an array of whole numbers. The components are
    dealt to ``LISTS`` lists, and every list scores its share of them block by block:

    1. each list names its k leaders in every block; their full scores give each query a cutoff
       that k vectors are known to reach;
    2. every list gives all entries with at least their even share of the cutoff; no vector that
       reaches the cutoff can miss that share in all lists;
    3. only those entries get their full scores.

    Ties go to the smaller ``vec_id``, and a query's own id is no candidate. Vectors that are null,
    hold nulls or are of another length than most take no part, nor do null ids. Of rows that
    share an id, the vector that sorts first counts. Of equal vectors only the k + 1 smallest ids
    are searched, as no others can be among the best k. Scores stay within 64 bits. Returns
    ``query_id, rank, vec_id, score``.
    """
    checkpoint_root(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where("vec_id is not null").where(F.forall("values", lambda x: x.isNotNull()))
        return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("values").cast("array<long>")).alias("values"))

    length = vectors.agg(F.mode(F.size("values"), True)).first()[0] or 0
    of_length = F.size("values") == max(length, 1)
    copies = Window.partitionBy("values").orderBy("vec_id")
    stored = usable(vectors).where(of_length).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable(queries).where(of_length).checkpoint()
    blocks, query_blocks = max(1, -(-stored.count() // BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored_for_all = stored.select("*", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = asked.withColumn("query_block", dealt(query_blocks))
    asked_by_all = asked.select("*", every(blocks).alias("block"))

    def searched(asking: DataFrame, rows: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return asking.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, schema)

    def in_lists(rows: DataFrame) -> DataFrame:
        width = -(-length // LISTS)
        shares = F.array(*[F.slice("values", 1 + i * width, width) for i in range(LISTS)])
        return rows.select("*", F.posexplode(shares).alias("list", "share")).drop("values").withColumnRenamed("share", "values")

    def entries(asking: DataFrame, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        """Pairs that any list chooses by its share of their scores."""

        def search(own: pa.Table, rows: pa.Table) -> pa.Table:
            found = [pa.table({"query_id": pa.array([], pa.int64()), "block": pa.array([], pa.int32()), "vec_id": pa.array([], pa.int64())})]
            if len(own) and len(rows):
                own = own.sort_by("vec_id")
                (queries, wanted), (ids, values) = _matrix(own), _matrix(rows)
                cutoff, block = own.column("cutoff").to_numpy(), rows.column("block")[0].as_py()
                for a in range(0, len(queries), ROWS_AT_ONCE):
                    part = slice(a, a + ROWS_AT_ONCE)
                    shares = products(wanted[part], values)
                    shares[queries[part, None] == ids] = -np.inf
                    query, row = np.nonzero(chosen(shares, cutoff[part, None]) & (shares > -np.inf))
                    found.append(pa.table({"query_id": queries[part][query], "block": np.full(len(row), block, dtype=np.int32), "vec_id": ids[row]}))
            return pa.concat_tables(found)

        found = searched(in_lists(asking), in_lists(stored_for_all), ["list", "block", "query_block"], search, "query_id long, block int, vec_id long")
        return found.groupBy("query_id", "block").agg(F.collect_set("vec_id").alias("wanted"))

    def resolved(pairs: DataFrame) -> DataFrame:
        """Full scores of the pairs; of each block, those that may be among a query's best k."""

        def search(own: pa.Table, rows: pa.Table) -> pa.Table:
            found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
            if len(own) and len(rows):
                ids, values = _matrix(rows)
                for query in own.to_pylist():
                    wanted = np.sort(np.array(query["wanted"], dtype=np.int64))
                    scores = products(np.array([query["values"]]), values[np.searchsorted(ids, wanted)])[0].astype(np.int64)
                    best = np.argsort(-scores.astype(float) if abs(scores).max() < 1 << 52 else [-int(s) for s in scores], kind="stable")[:k]
                    found.append(pa.table({"query_id": np.full(len(best), query["vec_id"]), "vec_id": wanted[best], "score": scores[best]}))
            return pa.concat_tables(found)

        asking = pairs.join(asked.withColumnRenamed("vec_id", "query_id"), "query_id").withColumnRenamed("query_id", "vec_id")
        found = searched(asking, stored_for_all, ["block", "query_block"], search, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    leaders = resolved(entries(asked_by_all.withColumn("cutoff", F.lit(0)), lambda shares, _: _leaders(shares, k)))
    cutoffs = leaders.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asking = asked_by_all.join(cutoffs, "vec_id", "left").fillna(LOWEST, "cutoff")
    reached = lambda shares, cutoff: (shares * LISTS >= cutoff) | (cutoff == LOWEST)
    return resolved(entries(asking, reached)).select("query_id", "rank", "vec_id", "score")


def run_exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 stored vectors that score highest for every fiftieth one, in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("values"))
    return highest_products(rows, rows.where("vec_id % 50 = 0"))
