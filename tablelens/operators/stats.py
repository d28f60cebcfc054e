"""Outcome statistics: correlations, rates by segment, contingency tables and chi-square tests.

Segment tables are built by unpivoting the grouping columns into ``(by_column, by_value)``
and grouping once, so several segmentations cost one scan and one shuffle. Grouping keys
that are null are left out, as a data-frame group-by does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import percent, round_half_even
from tablelens.functions.distributions import chi2_p_value


def _pair_stats(x: str, y: str, tag: str) -> list:
    """Aggregates for the Pearson r of x and y over rows where both are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xm = F.when(both, F.col(x).cast("double"))
    ym = F.when(both, F.col(y).cast("double"))
    return [
        F.covar_samp(xm, ym).alias(f"cov_{tag}"),
        F.stddev_samp(xm).alias(f"sx_{tag}"),
        F.stddev_samp(ym).alias(f"sy_{tag}"),
    ]


def _r(tag: str, diagonal: bool = False):
    sx, sy = F.col(f"sx_{tag}"), F.col(f"sy_{tag}")
    if diagonal:
        return F.when(sx > 0, F.lit(1.0))
    # least and greatest skip nulls, so clamp first and null out undefined values after.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.col(f"cov_{tag}"), sx * sy)))
    return F.when((sx > 0) & (sy > 0) & F.col(f"cov_{tag}").isNotNull(), r)


def pair_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """``i, j`` and ``n, x, y, xx, yy, xy``: count and sums over rows where both columns are present.

    Every task adds up one matrix for all pairs, measured from each column's least value. Only
    these sums are shuffled: one row per pair and task, whatever the number of rows. NaN counts
    as missing.
    """
    present = df.select(*[F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"c{i}") for i, c in enumerate(cols)])
    least = present.agg(*[F.min(c).alias(c) for c in present.columns]).first()
    least = np.array([least[c] or 0.0 for c in present.columns])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((6, len(cols), len(cols)))
        for batch in batches:
            x = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns]) - least
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            sums += there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x
        i, j = np.indices(sums.shape[1:])
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, *sums)], names=["i", "j", "n", "x", "y", "xx", "yy", "xy"])

    found = present.mapInArrow(add_up, "i long, j long, n double, x double, y double, xx double, yy double, xy double")
    return found.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, over pairwise complete rows.

    r is null for fewer than two complete rows or a column that is constant over them, and the
    diagonal is exactly 1.
    """
    n = F.col("n")
    spread = lambda square, total: n * F.col(square) - F.col(total) * F.col(total)
    varies = lambda square, total: spread(square, total) > 1e-14 * n * F.col(square)  # more than rounding
    r = F.try_divide(n * F.col("xy") - F.col("x") * F.col("y"), F.sqrt(spread("xx", "x")) * F.sqrt(spread("yy", "y")))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    names = F.array(*map(F.lit, cols))
    name = lambda place: names[F.col(place).cast("int")]
    return pair_sums(df, cols).select(
        name("i").alias("col_x"), name("j").alias("col_y"), F.when((n >= 2) & varies("xx", "x") & varies("yy", "y"), r).alias("r")
    )


def target_correlations(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Pearson r of each column with the target (the target itself gives 1), ascending, nulls last."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += _pair_stats(c, target, str(i))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), _r(str(i), diagonal=(c == target)).alias("r")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*").orderBy(F.asc_nulls_last("r"))


def _segments(df: DataFrame, by: list[str], outcome: str) -> DataFrame:
    """``(by_column, by_value, outcome, n)`` for each grouping column, null keys left out."""
    long = df.select(
        F.col(outcome),
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("by_column"), F.col(g).cast("string").alias("by_value")) for g in by])
        ).alias("s"),
    ).select("s.by_column", "s.by_value", outcome)
    return (
        long.where(F.col("by_value").isNotNull() & F.col(outcome).isNotNull())
        .groupBy("by_column", "by_value", outcome)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def outcome_counts(df: DataFrame, by: list[str], outcome: str) -> DataFrame:
    """Rows per grouping value and outcome value, for each grouping column."""
    return _segments(df, by, outcome)


def outcome_shares(df: DataFrame, by: list[str], outcome: str) -> DataFrame:
    """Counts per (grouping value, outcome) with the group's total and the within-group percentage.

    The window runs over the aggregated counts (one row per cell), never over input rows.
    """
    cells = _segments(df, by, outcome)
    total = F.sum("n").over(Window.partitionBy("by_column", "by_value"))
    return cells.select(
        "by_column", "by_value", outcome, "n", total.alias("group_total"), percent(F.col("n"), total).alias("pct")
    )


def outcome_rate(df: DataFrame, by_cols: list[str], outcome: str) -> DataFrame:
    """Rows and mean outcome per combination of keys; rows with a null key are left out."""
    keyed = df.na.drop(subset=list(by_cols))
    return keyed.groupBy(*by_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(outcome).cast("double")).alias("rate"))


def _rate_pct(df: DataFrame, key: str, outcome: str) -> DataFrame:
    # Multiplied before the division, so that a tie such as 23 of 80 stays one.
    rate = F.sum(F.col(outcome).cast("double")) * 100.0 / F.count(outcome)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), round_half_even(rate, 1).alias("rate_pct"))


def rate_by_prefix(df: DataFrame, col: str, outcome: str, name: str = "deck") -> DataFrame:
    """Outcome rate (percent, 1 decimal, ties to even) by the first character of a column, highest first.

    Empty or null values give no prefix and are left out.
    """
    prefix = F.substring(F.col(col), 1, 1)
    keyed = df.select(prefix.alias(name), F.col(outcome)).where(F.col(name).isNotNull() & (F.col(name) != ""))
    return _rate_pct(keyed, name, outcome).orderBy(F.desc("rate_pct"))


def band_labels(edges: list[float]) -> list[str]:
    """Right-closed band labels such as '(0, 10]' for consecutive edges."""

    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)

    return [f"({fmt(lo)}, {fmt(hi)}]" for lo, hi in zip(edges[:-1], edges[1:])]


def rate_by_band(df: DataFrame, col: str, edges: list[float], outcome: str) -> DataFrame:
    """Outcome rate (percent) by right-closed bands of a numeric column; values outside are left out."""
    x = F.col(col).cast("double")
    band = None
    for (lo, hi), label in zip(zip(edges[:-1], edges[1:]), band_labels(edges)):
        cond = (x > F.lit(float(lo))) & (x <= F.lit(float(hi)))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    keyed = df.select(band.alias("band"), F.col(outcome)).where(F.col("band").isNotNull())
    return _rate_pct(keyed, "band", outcome)


# Age bands of ten years used for the passenger list; the last band spans 60 to 80.
AGE_BAND_EDGES = [0, 10, 20, 30, 40, 50, 60, 80]


def rate_by_sum(df: DataFrame, cols: list[str], outcome: str, name: str = "total") -> DataFrame:
    """Outcome rate (percent) by the sum of several count columns (e.g. relatives aboard)."""
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    keyed = df.select(total.cast("int").alias(name), F.col(outcome)).where(F.col(name).isNotNull())
    return _rate_pct(keyed, name, outcome)


def crosstab(df: DataFrame, rows: list[str], col: str) -> DataFrame:
    """Contingency table in long form, zero cells included, with row percentages (1 decimal).

    Row keys are the key combinations that occur; column keys are the values of ``col`` that
    occur anywhere. These values are gathered in one row, which every row key takes its zero
    cells from. An empty table gives no rows.
    """
    counts = df.na.drop(subset=[*rows, col]).groupBy(*rows, col).agg(F.count(F.lit(1)).alias("__n"))
    by_row = counts.groupBy(*rows).agg(
        F.sum("__n").alias("__total"), F.map_from_entries(F.collect_list(F.struct(col, "__n"))).alias("__cells")
    )
    values = df.agg(F.collect_set(col).alias("__values"))
    cells = by_row.crossJoin(values).select(*rows, "__total", "__cells", F.explode("__values").alias(col))
    n = F.coalesce(F.try_element_at("__cells", F.col(col)), F.lit(0)).cast("bigint")
    return cells.select(*rows, col, n.alias("n"), round_half_even(percent(n, F.col("__total")), 1).alias("pct"))


def chi_square(df: DataFrame, cols: list[str], target: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence of each column from the target.

    Cells stay in long form, so columns may have any number of values. Cells without rows add
    their expected counts, which are what the other cells' leave of the total. With dof 1, Yates'
    continuity correction applies; all four cells then differ from expectation by the same amount.
    Only the tail probabilities are evaluated in Python, on one row per column. A column without
    rows gives none.
    """
    long = df.select(
        F.col(target).cast("string").alias("outcome"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s"),
    ).select("s.column", "s.value", "outcome")
    cells = long.na.drop().groupBy("column", "value", "outcome").agg(F.count(F.lit(1)).cast("double").alias("seen"))
    by_value = cells.groupBy("column", "value").agg(F.sum("seen").alias("r"))
    by_outcome = cells.groupBy("column", "outcome").agg(F.sum("seen").alias("k"))
    values = by_value.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("r").alias("n"), F.sum(1 / F.col("r")).alias("per_r")
    )
    outcomes = by_outcome.groupBy("column").agg(F.count(F.lit(1)).alias("n_outcomes"), F.sum(1 / F.col("k")).alias("per_k"))
    sizes = values.join(outcomes, "column")
    expected = F.col("r") * F.col("k") / F.col("n")
    gap = F.abs(F.col("seen") - expected)
    sums = (
        cells.join(by_value, ["column", "value"]).join(by_outcome, ["column", "outcome"]).join(sizes, "column")
        .groupBy(*sizes.columns)
        .agg(
            F.count(F.lit(1)).alias("filled"), F.sum(gap * gap / expected).alias("chi2"),
            F.sum(expected).alias("covered"), F.max(gap).alias("gap"),
        )
    )
    empty = F.when(F.col("filled") < F.col("n_values") * F.col("n_outcomes"), F.col("n") - F.col("covered")).otherwise(0.0)
    corrected = F.pow(F.greatest(F.col("gap") - 0.5, F.lit(0.0)), 2) * F.col("n") * F.col("per_r") * F.col("per_k")
    dof = ((F.col("n_values") - 1) * (F.col("n_outcomes") - 1)).cast("int")
    chi2 = F.when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(F.col("chi2") + empty)
    tested = sums.select("column", chi2.alias("chi2"), dof.alias("dof"))
    p = chi2_p_value(F.col("chi2"), F.col("dof"))
    return tested.select("column", "chi2", "dof", p.alias("p_value"), (p < F.lit(alpha)).alias("significant"))
