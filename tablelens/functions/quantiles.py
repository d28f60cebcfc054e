"""Exact, linearly interpolated quantiles that scale with the data.

Spark's ``percentile`` keeps every distinct value of a column in one task. These helpers find
the same numbers (position ``(n - 1) * q`` in the sorted values, interpolated between its two
neighbours) by bracketing:

1. one pass counts the values and takes approximate quantiles on both sides of each wanted one;
   the sketch's error bound makes sure that the wanted ranks lie between them;
2. a second pass counts the values below each bracket and, one by one, those inside it;
3. only the values inside are ordered, about one in ``1 / SPAN`` of the rows.

Nothing is stored between the passes, and nothing is collected to the Spark driver. All columns
or groups share the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.ranking import totals_above

# Relative error of the sketch, and how far the brackets reach to either side of a quantile.
ERROR, SPAN = 1e-4, 5e-4
# With fewer values, rounding could put a wanted rank outside; the bracket is then the whole range.
FEWEST = 10_000


def _quantiles(values: DataFrame, probs: list[float], few_keys: bool, also: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``n`` and ``q``, an array of quantiles, for every key of ``values(key, x)``.

    The first pass takes the aggregates of ``x`` in ``also`` along.

    The brackets, one row per key, are broadcast only if the caller knows that there are few keys.
    """
    values = values.where(F.col("x").isNotNull() & ~F.isnan("x"))
    sides = [min(1.0, max(0.0, p + side)) for p in probs for side in (-SPAN, SPAN)]
    sketched = values.groupBy("key").agg(
        F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"), F.percentile_approx("x", sides, round(1 / ERROR)).alias("near"),
        *[value.alias(name) for name, value in (also or {}).items()],
    )
    own = F.struct("n", *(also or {}))
    few = F.col("n") < FEWEST
    brackets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.when(few, F.col("least")).otherwise(F.col("near")[2 * i]).alias("low"),
                F.when(few, F.col("most")).otherwise(F.col("near")[2 * i + 1]).alias("high"),
                ((F.col("n") - 1) * F.lit(float(p))).alias("pos"),
            )
            for i, p in enumerate(probs)
        ]
    )
    sketched = sketched.select(F.col("key").alias("of"), own.alias("own"), brackets.alias("brackets"))
    sketched = F.broadcast(sketched) if few_keys else sketched
    reached = F.filter("brackets", lambda b: F.col("x") <= b["high"])
    inside = values.join(sketched, F.col("key").eqNullSafe(F.col("of"))).select("key", "own", "x", F.explode(reached).alias("b"))
    # All values below a bracket count as one, ordered first.
    x = F.when(F.col("x") >= F.col("b.low"), F.col("x")).alias("x")
    counted = inside.groupBy("key", "own", "b.i", "b.pos", x).agg(F.count("*").alias("w"))
    order = Window.partitionBy("key", "i").orderBy(F.asc_nulls_first("x"))
    ranked = counted.withColumn("end", F.sum("w").over(order))
    holds = lambda k: F.max(F.when((k >= F.col("end") - F.col("w")) & (k < F.col("end")), F.col("x")))
    found = ranked.groupBy("key", "own", "i", "pos").agg(holds(F.floor("pos")).alias("low"), holds(F.ceil("pos")).alias("high"))
    v = F.col("low") + (F.col("high") - F.col("low")) * (F.col("pos") - F.floor("pos"))
    in_order = F.array_sort(F.collect_list(F.struct("i", v.alias("v"))))
    return found.groupBy("key", "own").agg(F.transform(in_order, lambda s: s["v"]).alias("q")).select("key", "own.*", "q")


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], also: dict[str, Column] | None = None) -> DataFrame:
    """One row per column: ``column``, ``n`` (present values) and ``q``, an array of the
    quantiles in ``probs`` order (null for a column without values).

    ``also`` names further aggregates of the values, called ``x``, which cost no pass of their own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("x")) for c in cols])
    found = _quantiles(df.select(F.explode(pairs).alias("p")).select("p.*"), probs, True, also)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    nothing = F.array_repeat(F.lit(None).cast("double"), len(probs))
    found = found.withColumnRenamed("key", "column")
    return names.join(F.broadcast(found), "column", "left").select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("q", nothing).alias("q"), *(also or {}))


def group_quantiles(df: DataFrame, group: str, col: str, probs: list[float], few_groups: bool = False) -> DataFrame:
    """``group``, ``n`` and ``q`` for every group with values; null is a group of its own."""
    return _quantiles(df.select(F.col(group).alias("key"), F.col(col).cast("double").alias("x")), probs, few_keys=few_groups).withColumnRenamed("key", group)


def quantile_row(df: DataFrame, cols: list[str], probs: list[float], prefix: str = "__q_") -> DataFrame:
    """The quantiles as one row with a column ``<prefix><col>`` (an array in ``probs`` order) per column."""
    long = exact_quantiles(df, cols, probs)
    return long.agg(*[F.first(F.when(F.col("column") == c, F.col("q")), ignorenulls=True).alias(f"{prefix}{c}") for c in cols])


def medians(df: DataFrame, cols: list[str], parts: list[Column]) -> list[dict[str, float]]:
    """The exact median of every column over the rows of each part, which a condition names.

    Rows are counted per distinct value, for all parts at once; the counts are then ordered in ranges.
    A column without values in a part is left out.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])
    names = [f"n{i}" for i in range(len(parts))]
    long = df.select(*[part.cast("long").alias(n) for n, part in zip(names, parts)], F.explode(pairs).alias("p")).select(*names, "p.*")
    counts = long.where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("column", "x").agg(*[F.sum(n).alias(n) for n in names])
    ranked = totals_above(counts, "column", "x", names)
    sizes = ranked.groupBy("column").agg(*[F.max(F.col(f"above_{n}") + F.col(n)).alias(f"all_{n}") for n in names])
    # The middle from above; with an even number of values there are two.
    holds = lambda n, k: F.max(F.when((F.col(f"above_{n}") <= k) & (k < F.col(f"above_{n}") + F.col(n)), F.col("x")))
    middle = lambda n: F.array(holds(n, F.floor(F.col(f"all_{n}") / 2)), holds(n, F.floor((F.col(f"all_{n}") - 1) / 2)))
    found = ranked.join(F.broadcast(sizes), "column").groupBy("column").agg(*[middle(n).alias(n) for n in names]).collect()
    return [{r["column"]: r[n][0] + (r[n][1] - r[n][0]) * 0.5 for r in found if r[n][0] is not None} for n in names]
