"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``edges(a, b)``.

    Each pass hangs all larger neighbours of a node on its smallest neighbour, then does the same
    with the smaller ones; the graph ends as stars around the smallest nodes after a number of
    passes that grows with the logarithm of its diameter. Passes are cut by ``checkpoint()``.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = hung.union(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
