"""Ranks within groups without putting a group, or a value that many rows share, in one task.

``F.rank().over(Window.partitionBy(g).orderBy(desc(v)))`` sorts each group in a single task, so
one large group (a busy month) bounds the whole job. Here rows are counted per distinct value
first, which combines equal values before any shuffle. The counts are dealt to tasks by ranges
of (group, value), as many as the session has shuffle partitions; each range is summed on its
own and starts from the totals of the group's higher ranges. Joined back to the rows, the
sums are the ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import checkpoint_root


def totals_above(counts: DataFrame, group: str, value: str, sums: list[str]) -> DataFrame:
    """Adds ``above_<c>`` for each of ``sums``: its total over the group's strictly higher values.

    ``counts`` has one row per group and value. A null value lies below all others.
    """
    checkpoint_root(counts.sparkSession)
    down = F.desc_nulls_last(value)
    # The part of a row must not change once it is read, so the counts are written with it.
    parts = counts.repartitionByRange(F.col(group), down).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = lambda c, order: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = Window.partitionBy("__group").orderBy("__of")
    totals = parts.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__of")).agg(*[F.sum(c).alias(f"__{c}") for c in sums])
    totals = totals.select("__group", "__of", *[before(f"__{c}", earlier).alias(f"__{c}") for c in sums])
    inside = Window.partitionBy(group, "__part").orderBy(down)
    summed = parts.withColumns({f"above_{c}": before(c, inside) for c in sums})
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__of"))
    return summed.join(totals, same).select(*counts.columns, *[(F.col(f"above_{c}") + F.col(f"__{c}")).alias(f"above_{c}") for c in sums])


def rank_desc_within(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Adds ``name``: 1 plus the number of rows of the same group with a strictly larger value.

    Rows with a null value rank after every present value of their group, tied with each other.
    """
    counts = df.groupBy(F.col(group).alias("__g"), F.col(value).alias("__v")).agg(F.count("*").alias("__n"))
    ranked = totals_above(counts, "__g", "__v", ["__n"])
    same = F.col(group).eqNullSafe(F.col("__g")) & F.col(value).eqNullSafe(F.col("__v"))
    return df.join(ranked, same).select(*df.columns, (F.col("above___n") + 1).cast("int").alias(name))


def auc_within(df: DataFrame, group: str, score: str, positive: str) -> DataFrame:
    """``group`` and ``auc``: how often a row with ``positive`` true scores above one without.

    Ties count one half. Null where a group lacks one of the two; rows with nulls are left out.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(positive).isNotNull())
    counts = rows.groupBy(group, score).agg(F.count_if(positive).alias("pos"), F.count_if(~F.col(positive)).alias("neg"))
    won = F.sum(F.col("neg") * (F.col("above_pos") + F.col("pos") / 2.0))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return totals_above(counts, group, score, ["pos"]).groupBy(group).agg(F.try_divide(won, pairs).alias("auc"))
