"""Cleaning, outlier detection and encoding.

Statistics that steer a row-level step (medians, quartile fences) are computed as a one-row
aggregate and attached to every row with a broadcast cross join of that single row, so the
whole step stays one lazy plan and nothing but the plan passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.quantiles import group_quantiles, quantile_row


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls and NaN by the column's exact median (linear interpolation). All-null columns stay null.

    Whole-number columns become double, since their median may lie between two values.
    """
    if not cols:
        return df
    medians = quantile_row(df, cols, [0.5], prefix="__med_")
    fractions = [c for c in cols if dict(df.dtypes)[c] in ("float", "double")]
    df = df.withColumns({c: F.nullif(F.col(c), F.lit(float("nan"))) for c in fractions})
    filled = df.crossJoin(F.broadcast(medians))
    whole = {c for c, kind in df.dtypes if kind in ("tinyint", "smallint", "int", "bigint")}
    kinds = {c: "double" if c in whole else df.schema[c].dataType for c in cols}
    out = [
        (F.coalesce(F.col(c).cast(kinds[c]), F.col(f"__med_{c}")[0].cast(kinds[c])).alias(c) if c in cols else F.col(c))
        for c in df.columns
    ]
    return filled.select(*out)


def fill_group_median(df: DataFrame, col: str, group: str) -> DataFrame:
    """Adds ``<col>_filled``; where it is true, a null or NaN took the exact median of its group.

    Rows without a group, and groups without values, take the median of all values; if there are
    none, null. One search finds the medians of all groups and of the whole column.
    """
    none = F.lit(None).cast(df.schema[group].dataType)
    keys = F.array(F.struct(F.lit(False).alias("whole"), F.col(group).alias("group")), F.struct(F.lit(True).alias("whole"), none.alias("group")))
    medians = group_quantiles(df.select(F.explode(keys).alias("of"), col), "of", col, [0.5]).select("of.*", F.col("q")[0].alias("__median"))
    whole = medians.where("whole").agg(F.first("__median").alias("__whole"))
    medians = medians.where("not whole and group is not null").select(F.col("group").alias(group), "__median")
    own = F.nullif(F.col(col).cast("double"), F.lit(float("nan")))
    filled = F.coalesce(own, "__median", "__whole")
    joined = df.join(medians, group, "left").crossJoin(F.broadcast(whole))
    others = [filled.alias(c) if c == col else F.col(c) for c in df.columns]
    return joined.select(*others, (own.isNull() & filled.isNotNull()).alias(f"{col}_filled"))


def fill_constants(df: DataFrame, constants: dict[str, object]) -> DataFrame:
    """Replace nulls by fixed values, e.g. ``{"Cabin": "Unknown"}``."""
    return df.select(
        *[(F.coalesce(F.col(c), F.lit(constants[c])).alias(c) if c in constants else F.col(c)) for c in df.columns]
    )


def drop_missing(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows missing any of the required columns."""
    return df.na.drop(how="any", subset=required) if required else df


def clean(
    df: DataFrame,
    median_cols: list[str] = (),
    constants: dict[str, object] | None = None,
    required: list[str] = (),
) -> DataFrame:
    """Median fill, then constant fill, then drop rows missing a required column.

    The medians are taken before any row is dropped.
    """
    return drop_missing(fill_constants(fill_median(df, list(median_cols)), constants or {}), list(required))


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """The cleaned passenger list: median age filled, missing cabins 'Unknown', rows without a port dropped."""
    return clean(passengers, median_cols=["Age"], constants={"Cabin": "Unknown"}, required=["Embarked"])


def fill_ages_by_group(passengers: DataFrame) -> DataFrame:
    """The cleaned passengers, with missing ages filled by the median of men, women or children.

    ``who`` is ``child`` below 16 years, and for boys of unknown age, who carry the title Master;
    otherwise ``man`` or ``woman`` by sex, or null. Medians are taken before any row is dropped.
    """
    age = F.nullif("Age", F.lit(float("nan")))
    child = (age < 16) | (age.isNull() & F.contains("Name", F.lit(", Master.")))
    who = F.when(child, "child").when(F.col("Sex") == "male", "man").when(F.col("Sex") == "female", "woman")
    filled = fill_group_median(passengers.withColumn("who", who), "Age", "who")
    return clean(filled, constants={"Cabin": "Unknown"}, required=["Embarked"])


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """One row with ``<col>__lower`` and ``<col>__upper`` per column: ``q25 - k*IQR`` and ``q75 + k*IQR``."""
    wide = quantile_row(df, cols, [0.25, 0.75], prefix="__q_")
    out = []
    for c in cols:
        q1, q3 = F.col(f"__q_{c}")[0], F.col(f"__q_{c}")[1]
        out += [(q1 - F.lit(k) * (q3 - q1)).alias(f"{c}__lower"), (q3 + F.lit(k) * (q3 - q1)).alias(f"{c}__upper")]
    return wide.select(*out)


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the IQR fences; rows are reported, never removed."""
    fences = iqr_fences(df, [col], k)
    x = F.col(col).cast("double")
    return (
        df.crossJoin(F.broadcast(fences))
        .where((x < F.col(f"{col}__lower")) | (x > F.col(f"{col}__upper")))
        .select(*df.columns)
    )


def outlier_summary(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Fences, outlier count and outlier share of all rows, per column."""
    fences = iqr_fences(df, cols, k)
    counted = df.crossJoin(F.broadcast(fences)).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.first(F.col(f"{c}__lower")).alias(f"{c}__lower") for c in cols],
        *[F.first(F.col(f"{c}__upper")).alias(f"{c}__upper") for c in cols],
        *[
            F.count_if(
                (F.col(c).cast("double") < F.col(f"{c}__lower")) | (F.col(c).cast("double") > F.col(f"{c}__upper"))
            ).alias(f"{c}__n")
            for c in cols
        ],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__lower").alias("lower"),
            F.col(f"{c}__upper").alias("upper"),
            F.col(f"{c}__n").alias("n_outliers"),
            F.try_divide(F.col(f"{c}__n") * F.lit(100.0), F.col("__rows").cast("double")).alias("pct"),
        )
        for c in cols
    ]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def encode_values(df: DataFrame, col: str, mapping: dict[str, int]) -> DataFrame:
    """Replace a column's values by codes; values not in ``mapping`` (or null) become null."""
    code = None
    for value, c in mapping.items():
        code = (F.when(F.col(col) == F.lit(value), F.lit(c)) if code is None else code.when(F.col(col) == F.lit(value), F.lit(c)))
    expr = code.cast("int") if code is not None else F.lit(None).cast("int")
    return df.select(*[(expr.alias(col) if c == col else F.col(c)) for c in df.columns])


# Codes for passenger sex, as used by the correlation analysis.
SEX_CODES = {"male": 0, "female": 1}


def one_hot(df: DataFrame, col: str, prefix: str, categories: list[str], drop_first: bool = True) -> DataFrame:
    """Adds a 0/1 column ``<prefix>_<value>`` per category, in code point order, first one dropped.

    The caller names the categories, so the columns are the same whatever rows a batch holds. The
    source column is kept. Null rows and other values get 0 in every indicator.
    """
    kept = sorted(categories, key=lambda s: s.encode("utf-8"))[1 if drop_first else 0 :]
    return df.withColumns(
        {f"{prefix}_{v}": F.coalesce((F.col(col).cast("string") == F.lit(v)).cast("int"), F.lit(0)) for v in kept}
    )
