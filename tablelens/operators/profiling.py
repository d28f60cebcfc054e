"""Profiling of any table: samples, schema, numeric and text summaries, missing values.

Every summary is computed with one wide aggregation or one unpivot followed by one
grouping, so a table is scanned once per summary rather than once per column. Results are
small tables (one row per column, or per column and value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tablelens.functions.columns import present
from tablelens.functions.quantiles import exact_quantiles


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _rows(wide: DataFrame, structs: list) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def sample_rows(df: DataFrame, id_col: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of the id.

    Every row gets a pseudo-random key from (seed, id); the ``n`` smallest keys win. The plan
    is a per-partition top-n, so only ``n`` rows per partition reach the final task. The same
    seed on the same table gives the same rows.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.orderBy(key, F.col(id_col)).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type name, count of present values and row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return _rows(
        wide,
        [
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"c{i}").alias("n_non_null"),
                F.col("__rows").alias("n_rows"),
            )
            for i, f in enumerate(fields)
        ],
    )


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per numeric column.

    Quartiles interpolate linearly between neighbours (1, 2, 3, 4 give 1.75, 2.5, 3.25) and are
    found without holding a column's distinct values in one task (see
    :mod:`tablelens.functions.quantiles`). Nulls and NaN are ignored; a column without values gives
    null statistics.
    """
    x = F.col("x")
    also = {"mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)}
    found = exact_quantiles(df, cols or numeric_columns(df), [0.25, 0.5, 0.75], also)
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    return found.select("column", F.col("n").alias("count"), "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", *quartiles, "max")


def melt_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form ``(column, value)`` of the given columns, values cast to string, nulls dropped."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("r")
    ).select("r.*")
    return long.where(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, value, n)`` for every present value of each column: one shuffle for all columns.

    The grouping combines map-side, so a value held by a large share of rows costs one
    partial count per partition.
    """
    return melt_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _column_names(df: DataFrame, cols: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")


def describe_categorical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    The mode breaks ties by the smallest value; a column without values gives count 0,
    n_unique 0 and a null top and freq.
    """
    cols = cols or string_columns(df)
    freq = value_frequencies(df, cols)
    summary = freq.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("_top"),
    )
    names = _column_names(df, cols)
    return (
        names.join(F.broadcast(summary), "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
            F.col("_top.value").alias("top"),
            F.col("_top.n").cast("bigint").alias("freq"),
        )
    )


def value_counts(df: DataFrame, cols: list[str] | None = None, rare_below: float | None = None) -> DataFrame:
    """Frequency and share of every present value per column; optionally flags rare values.

    The share's denominator is the column's count of present values, taken in one
    aggregation over the table and broadcast (one row per column).
    """
    cols = cols or string_columns(df)
    freq = value_frequencies(df, cols)
    totals_wide = df.agg(*[F.count(F.col(c)).alias(f"t{i}") for i, c in enumerate(cols)])
    totals = _rows(totals_wide, [F.struct(F.lit(c).alias("column"), F.col(f"t{i}").alias("_total")) for i, c in enumerate(cols)])
    out = freq.join(F.broadcast(totals), "column").select(
        "column", "value", "n", (F.col("n") / F.col("_total")).alias("share")
    )
    if rare_below is not None:
        out = out.withColumn("is_rare", F.col("share") < F.lit(rare_below))
    return out


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing and present counts per column (NaN counts as missing in float columns)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        is_float = isinstance(f.dataType, (DoubleType, FloatType))
        aggs.append(F.count_if(~present(f.name, nan_is_missing=is_float)).alias(f"m{i}"))
    wide = df.agg(*aggs)
    return _rows(
        wide,
        [
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"m{i}").alias("n_missing"),
                (F.col("__rows") - F.col(f"m{i}")).alias("n_present"),
                F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("__rows").cast("double")).alias("pct_missing"),
            )
            for i, f in enumerate(fields)
        ],
    )


def missing_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row counts per presence pattern: one character per column, '1' present and '0' missing."""
    pattern = F.concat(*[F.when(F.col(c).isNotNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return (
        df.select(pattern.alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "pattern",
            F.length(F.regexp_replace("pattern", "0", "")).cast("int").alias("n_present"),
            "n_rows",
        )
    )
