"""Passenger-list exploration jobs: each reads ``passengers`` under ``data_dir``.

Jobs on the cleaned list start from :func:`tablelens.operators.cleaning.clean_passengers`
(median age, 'Unknown' cabins, rows without a port dropped). The SQL constants state the
same results in DuckDB SQL over the stored table, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import cleaning, distributions, profiling, stats, survival
from tablelens.session import work_path
from tablelens.sources.tables import read_table, schema_of

NUMERIC_COLUMNS = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
CORRELATION_COLUMNS = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Emb_Q", "Emb_S"]
BOX_COLUMNS = ["Pclass", "SibSp", "Parch", "Age", "Fare"]
SHARE_COLUMNS = ["Sex", "Pclass", "Embarked"]
COUNT_COLUMNS = ["SibSp", "Parch"]
PATTERN_COLUMNS = ["Age", "Cabin", "Embarked"]
PORTS = ["C", "Q", "S"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_passengers(passengers(spark, data_dir))


def boarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list with ages as stored, for jobs that don't read them: no median is computed."""
    return cleaning.clean(passengers(spark, data_dir), constants={"Cabin": "Unknown"}, required=["Embarked"])


def encoded(clean_df: DataFrame) -> DataFrame:
    """Cleaned passengers with Sex coded 0/1 and port indicators, ready for correlation."""
    return cleaning.one_hot(cleaning.encode_values(clean_df, "Sex", cleaning.SEX_CODES), "Embarked", "Emb", PORTS)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_CLEANED_SQL = """
SELECT PassengerId, Survived, Pclass, Name, Sex, COALESCE(Age, (SELECT median(Age) FROM passengers)) AS Age,
       SibSp, Parch, Ticket, Fare, COALESCE(Cabin, 'Unknown') AS Cabin, Embarked
FROM passengers WHERE Embarked IS NOT NULL
"""


def run_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows drawn at random with a fixed seed, for a first look."""
    return profiling.sample_rows(passengers(spark, data_dir), "PassengerId", n=20, seed=42)


def run_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column with its type and count of present values."""
    return profiling.schema_profile(passengers(spark, data_dir))


SCHEMA_PROFILE_SQL = _union(
    [
        f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS dtype, "
        f"COUNT({f.name}) AS n_non_null, COUNT(*) AS n_rows FROM passengers"
        for f in schema_of("passengers").fields
    ]
)


def run_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of each numeric column."""
    return profiling.describe_numeric(passengers(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = _union(
    [
        f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, "
        f"STDDEV_SAMP({c}::DOUBLE) AS std, MIN({c})::DOUBLE AS min, "
        f"QUANTILE_CONT({c}::DOUBLE, 0.25) AS q25, QUANTILE_CONT({c}::DOUBLE, 0.5) AS q50, "
        f"QUANTILE_CONT({c}::DOUBLE, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM passengers"
        for c in NUMERIC_COLUMNS
    ]
)


def run_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of each text column."""
    return profiling.describe_categorical(passengers(spark, data_dir), TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = _union(
    [
        f"""SELECT '{c}' AS "column", (SELECT COUNT({c}) FROM passengers) AS count,
       (SELECT COUNT(DISTINCT {c}) FROM passengers) AS n_unique,
       (SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM passengers WHERE {c} IS NOT NULL GROUP BY v)
        ORDER BY n DESC, v LIMIT 1) AS top,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM passengers WHERE {c} IS NOT NULL GROUP BY {c})) AS freq"""
        for c in TEXT_COLUMNS
    ]
)


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every value of each text column."""
    return profiling.value_counts(passengers(spark, data_dir), TEXT_COLUMNS)


VALUE_COUNTS_SQL = _union(
    [
        f"""SELECT '{c}' AS "column", {c} AS value, COUNT(*) AS n,
       COUNT(*) / (SELECT COUNT({c}) FROM passengers)::DOUBLE AS share
FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}"""
        for c in TEXT_COLUMNS
    ]
)


def run_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present counts per column with the missing percentage."""
    return profiling.missing_profile(passengers(spark, data_dir))


def _missing_expr(name: str, is_double: bool) -> str:
    cond = f"{name} IS NULL OR isnan({name})" if is_double else f"{name} IS NULL"
    return f"COUNT(*) FILTER (WHERE {cond})"


MISSING_PROFILE_SQL = _union(
    [
        f"SELECT '{f.name}' AS \"column\", {_missing_expr(f.name, f.dataType.simpleString() == 'double')} AS n_missing, "
        f"COUNT(*) - {_missing_expr(f.name, f.dataType.simpleString() == 'double')} AS n_present, "
        f"100.0 * {_missing_expr(f.name, f.dataType.simpleString() == 'double')} / COUNT(*) AS pct_missing FROM passengers"
        for f in schema_of("passengers").fields
    ]
)


def run_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per pattern of missing age, cabin and port."""
    return profiling.missing_patterns(passengers(spark, data_dir), PATTERN_COLUMNS)


MISSING_PATTERNS_SQL = """
WITH p AS (
  SELECT (CASE WHEN Age IS NULL THEN '0' ELSE '1' END) || (CASE WHEN Cabin IS NULL THEN '0' ELSE '1' END)
         || (CASE WHEN Embarked IS NULL THEN '0' ELSE '1' END) AS pattern
  FROM passengers
)
SELECT pattern, CAST(length(replace(pattern, '0', '')) AS INTEGER) AS n_present, COUNT(*) AS n_rows
FROM p GROUP BY pattern
"""


def run_clean_passengers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned passenger table and return it as stored.

    The missing values left per column are counted in a table next to it (``<path>-missing``).
    """
    path = out_path or work_path(spark, "clean_passengers")
    cleaned(spark, data_dir).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    profiling.missing_profile(stored).write.mode("errorifexists").parquet(f"{path}-missing")
    return stored


CLEAN_PASSENGERS_SQL = _CLEANED_SQL


def run_cleaning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and rows of every passenger column before and after cleaning."""

    def counts(df: DataFrame, when: str) -> DataFrame:
        rows = (F.col("n_missing") + F.col("n_present")).alias(f"rows_{when}")
        return profiling.missing_profile(df).select("column", F.col("n_missing").alias(f"missing_{when}"), rows)

    both = counts(passengers(spark, data_dir), "before").join(counts(run_clean_passengers(spark, data_dir), "after"), "column")
    return both.select("column", "missing_before", "missing_after", "rows_before", "rows_after")


def run_fill_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned passengers whose missing ages take the median of men, women or children."""
    filled = cleaning.fill_ages_by_group(passengers(spark, data_dir))
    return filled.select("PassengerId", "who", "Age", F.col("Age_filled").alias("age_filled"))


FILL_AGE_BY_GROUP_SQL = """
WITH known AS (SELECT * REPLACE (CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age) FROM passengers),
grouped AS (
  SELECT *, CASE WHEN Age < 16 OR (Age IS NULL AND contains(Name, ', Master.')) THEN 'child'
                 WHEN Sex = 'male' THEN 'man' WHEN Sex = 'female' THEN 'woman' END AS who
  FROM known
), medians AS (SELECT who, median(Age) AS m FROM grouped WHERE who IS NOT NULL GROUP BY who)
SELECT PassengerId, g.who, COALESCE(Age, m, (SELECT median(Age) FROM known)) AS Age,
       Age IS NULL AND COALESCE(m, (SELECT median(Age) FROM known)) IS NOT NULL AS age_filled
FROM grouped g LEFT JOIN medians USING (who) WHERE Embarked IS NOT NULL
"""


def run_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each passenger factor matters to two models of survival."""
    return survival.factor_importance(passengers(spark, data_dir))


def run_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose fare lies outside the 1.5 IQR fences (reported, not removed)."""
    return cleaning.iqr_outliers(cleaned(spark, data_dir), "Fare", k=1.5)


IQR_OUTLIERS_SQL = f"""
WITH c AS ({_CLEANED_SQL}),
q AS (SELECT QUANTILE_CONT(Fare, 0.25) AS q1, QUANTILE_CONT(Fare, 0.75) AS q3 FROM c)
SELECT c.* FROM c, q WHERE c.Fare < q1 - 1.5 * (q3 - q1) OR c.Fare > q3 + 1.5 * (q3 - q1)
"""


def run_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences, outlier counts and shares for age and fare on the cleaned list."""
    return cleaning.outlier_summary(cleaned(spark, data_dir), ["Age", "Fare"], k=1.5)


OUTLIER_SUMMARY_SQL = f"WITH c AS ({_CLEANED_SQL})\n" + _union(
    [
        f"""SELECT '{c}' AS "column", lo AS lower, hi AS upper,
       (SELECT COUNT(*) FROM c WHERE {c} < lo OR {c} > hi) AS n_outliers,
       100.0 * (SELECT COUNT(*) FROM c WHERE {c} < lo OR {c} > hi) / (SELECT COUNT(*) FROM c) AS pct
FROM (SELECT QUANTILE_CONT({c}, 0.25) - 1.5 * (QUANTILE_CONT({c}, 0.75) - QUANTILE_CONT({c}, 0.25)) AS lo,
             QUANTILE_CONT({c}, 0.75) + 1.5 * (QUANTILE_CONT({c}, 0.75) - QUANTILE_CONT({c}, 0.25)) AS hi FROM c)"""
        for c in ["Age", "Fare"]
    ]
)


def run_encode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned list with sex coded male 0, female 1."""
    return cleaning.encode_values(cleaned(spark, data_dir), "Sex", cleaning.SEX_CODES)


ENCODE_VALUES_SQL = f"""
SELECT PassengerId, Survived, Pclass, Name,
       CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS Sex,
       Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM ({_CLEANED_SQL})
"""


def run_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port indicators on the cleaned list, first level dropped."""
    out = cleaning.one_hot(boarded(spark, data_dir), "Embarked", "Emb", PORTS)
    return out.select("PassengerId", "Embarked", *[c for c in out.columns if c.startswith("Emb_")])


ONE_HOT_SQL = f"""
SELECT PassengerId, Embarked,
       CAST(Embarked = 'Q' AS INTEGER) AS Emb_Q, CAST(Embarked = 'S' AS INTEGER) AS Emb_S
FROM ({_CLEANED_SQL})
"""

_ENCODED_SQL = f"""
SELECT Survived, Pclass, CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS Sex, Age, SibSp, Parch, Fare,
       CAST(Embarked = 'Q' AS INTEGER) AS Emb_Q, CAST(Embarked = 'S' AS INTEGER) AS Emb_S
FROM ({_CLEANED_SQL})
"""


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between all numeric columns of the cleaned, encoded list."""
    return stats.correlation_matrix(encoded(cleaned(spark, data_dir)), CORRELATION_COLUMNS)


CORRELATION_MATRIX_SQL = f"WITH e AS ({_ENCODED_SQL})\n" + _union(
    [
        f"SELECT '{x}' AS col_x, '{y}' AS col_y, CORR({y}::DOUBLE, {x}::DOUBLE) AS r FROM e"
        for x in CORRELATION_COLUMNS
        for y in CORRELATION_COLUMNS
    ]
)


def run_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric column with survival, ascending."""
    return stats.target_correlations(encoded(cleaned(spark, data_dir)), "Survived", CORRELATION_COLUMNS)


TARGET_CORRELATIONS_SQL = f"WITH e AS ({_ENCODED_SQL})\n" + _union(
    [f"SELECT '{c}' AS \"column\", CORR({c}::DOUBLE, Survived::DOUBLE) AS r FROM e" for c in CORRELATION_COLUMNS]
)


def run_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivor counts and within-group percentages by sex, class and port."""
    return stats.outcome_shares(boarded(spark, data_dir), SHARE_COLUMNS, "Survived")


OUTCOME_SHARES_SQL = f"WITH c AS ({_CLEANED_SQL}), s AS (\n" + _union(
    [
        f"SELECT '{g}' AS by_column, CAST({g} AS VARCHAR) AS by_value, Survived, COUNT(*) AS n "
        f"FROM c WHERE {g} IS NOT NULL GROUP BY {g}, Survived"
        for g in SHARE_COLUMNS
    ]
) + """)
SELECT by_column, by_value, Survived, n, CAST(SUM(n) OVER (PARTITION BY by_column, by_value) AS BIGINT) AS group_total,
       100.0 * n / SUM(n) OVER (PARTITION BY by_column, by_value) AS pct
FROM s"""


def run_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivor counts by siblings or spouses and by parents or children aboard."""
    return stats.outcome_counts(boarded(spark, data_dir), COUNT_COLUMNS, "Survived")


OUTCOME_COUNTS_SQL = f"WITH c AS ({_CLEANED_SQL})\n" + _union(
    [
        f"SELECT '{g}' AS by_column, CAST({g} AS VARCHAR) AS by_value, Survived, COUNT(*) AS n "
        f"FROM c WHERE {g} IS NOT NULL GROUP BY {g}, Survived"
        for g in COUNT_COLUMNS
    ]
)


def run_rate_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by deck (first letter of the cabin), highest first."""
    return stats.rate_by_prefix(boarded(spark, data_dir), "Cabin", "Survived", name="deck")


RATE_BY_PREFIX_SQL = f"""
SELECT substr(Cabin, 1, 1) AS deck, COUNT(*) AS n, round_even(100.0 * AVG(Survived), 1) AS rate_pct
FROM ({_CLEANED_SQL}) WHERE Cabin IS NOT NULL AND Cabin <> ''
GROUP BY deck ORDER BY rate_pct DESC
"""


def run_outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by class and sex."""
    return stats.outcome_rate(boarded(spark, data_dir), ["Pclass", "Sex"], "Survived")


OUTCOME_RATE_SQL = f"""
SELECT Pclass, Sex, COUNT(*) AS n, AVG(Survived::DOUBLE) AS rate
FROM ({_CLEANED_SQL}) WHERE Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY Pclass, Sex
"""


def run_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by sex and class as a contingency table with row percentages, zero cells kept."""
    return stats.crosstab(boarded(spark, data_dir), ["Sex", "Pclass"], "Survived")


CROSSTAB_SQL = f"""
WITH a AS ({_CLEANED_SQL}),
c AS (SELECT * FROM a WHERE Sex IS NOT NULL AND Pclass IS NOT NULL),
rk AS (SELECT Sex, Pclass, COUNT(*) AS total FROM c GROUP BY Sex, Pclass),
ck AS (SELECT DISTINCT Survived FROM a WHERE Survived IS NOT NULL),
cnt AS (SELECT Sex, Pclass, Survived, COUNT(*) AS n FROM c GROUP BY Sex, Pclass, Survived)
SELECT rk.Sex, rk.Pclass, ck.Survived, COALESCE(cnt.n, 0) AS n,
       round_even(100.0 * COALESCE(cnt.n, 0) / rk.total, 1) AS pct
FROM rk CROSS JOIN ck
LEFT JOIN cnt ON cnt.Sex = rk.Sex AND cnt.Pclass = rk.Pclass AND cnt.Survived = ck.Survived
"""


def run_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of survival against sex, class and port on the cleaned list."""
    return stats.chi_square(boarded(spark, data_dir), SHARE_COLUMNS, "Survived", alpha=0.05)


def run_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by ten-year age band."""
    return stats.rate_by_band(cleaned(spark, data_dir), "Age", stats.AGE_BAND_EDGES, "Survived")


RATE_BY_BAND_SQL = f"""
WITH b AS (
  SELECT Survived, CASE
    WHEN Age > 0 AND Age <= 10 THEN '(0, 10]' WHEN Age > 10 AND Age <= 20 THEN '(10, 20]'
    WHEN Age > 20 AND Age <= 30 THEN '(20, 30]' WHEN Age > 30 AND Age <= 40 THEN '(30, 40]'
    WHEN Age > 40 AND Age <= 50 THEN '(40, 50]' WHEN Age > 50 AND Age <= 60 THEN '(50, 60]'
    WHEN Age > 60 AND Age <= 80 THEN '(60, 80]' END AS band
  FROM ({_CLEANED_SQL})
)
SELECT band, COUNT(*) AS n, round_even(100.0 * AVG(Survived), 1) AS rate_pct FROM b WHERE band IS NOT NULL GROUP BY band
"""


def run_rate_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by family size (relatives aboard)."""
    return stats.rate_by_sum(boarded(spark, data_dir), ["SibSp", "Parch"], "Survived", name="total")


RATE_BY_SUM_SQL = f"""
SELECT CAST(SibSp + Parch AS INTEGER) AS total, COUNT(*) AS n, round_even(100.0 * AVG(Survived), 1) AS rate_pct
FROM ({_CLEANED_SQL}) WHERE SibSp IS NOT NULL AND Parch IS NOT NULL GROUP BY total
"""


def run_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the numeric columns of the cleaned list."""
    return distributions.box_stats(cleaned(spark, data_dir), BOX_COLUMNS)


BOX_STATS_SQL = f"WITH c AS ({_CLEANED_SQL})\n" + _union(
    [
        f"""SELECT '{x}' AS "column", q1, med AS median, q3,
       (SELECT MIN({x})::DOUBLE FROM c WHERE {x} >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       (SELECT MAX({x})::DOUBLE FROM c WHERE {x} <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       (SELECT COUNT(*) FROM c WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT QUANTILE_CONT({x}::DOUBLE, 0.25) AS q1, QUANTILE_CONT({x}::DOUBLE, 0.5) AS med,
             QUANTILE_CONT({x}::DOUBLE, 0.75) AS q3 FROM c)"""
        for x in BOX_COLUMNS
    ]
)


def run_grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of age per survival group on a 100-point grid (violin shape)."""
    return distributions.grouped_density(cleaned(spark, data_dir), "Age", "Survived", grid=100, cut=2.0)


GROUPED_DENSITY_SQL = f"""
WITH c AS (SELECT Survived, Age FROM ({_CLEANED_SQL}) WHERE Age IS NOT NULL AND Survived IS NOT NULL),
g AS (
  SELECT Survived, COUNT(*) AS n, STDDEV_SAMP(Age) AS s, MIN(Age) AS lo, MAX(Age) AS hi,
         STDDEV_SAMP(Age) * POW(COUNT(*), -0.2) AS h
  FROM c GROUP BY Survived HAVING COUNT(*) >= 2 AND STDDEV_SAMP(Age) > 0
),
pts AS (
  SELECT g.*, i, (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS x
  FROM g CROSS JOIN range(100) AS t(i)
)
SELECT pts.Survived, CAST(pts.i AS INTEGER) AS i, pts.x,
       SUM(EXP(-0.5 * POW((pts.x - c.Age) / pts.h, 2))) / (pts.n * pts.h * SQRT(2 * PI())) AS density
FROM pts JOIN c ON c.Survived = pts.Survived
GROUP BY pts.Survived, pts.i, pts.x, pts.n, pts.h
"""


def run_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare histogram in log10 bins shared by the survival groups."""
    return distributions.log_histogram(boarded(spark, data_dir), "Fare", "Survived", bins=50)


LOG_HISTOGRAM_SQL = f"""
WITH c AS (SELECT Survived, LOG10(Fare) AS l FROM ({_CLEANED_SQL}) WHERE Fare > 0 AND Survived IS NOT NULL),
r AS (SELECT MIN(l) AS lmin, (MAX(l) - MIN(l)) / 50 AS w FROM c),
b AS (
  SELECT Survived, CAST(CASE WHEN w > 0 THEN LEAST(FLOOR((l - lmin) / w) + 1, 50) ELSE 1 END AS INTEGER) AS bin, lmin, w
  FROM c, r
)
SELECT Survived, bin, POW(10, lmin + (bin - 1) * w) AS lo, POW(10, lmin + bin * w) AS hi, COUNT(*) AS n
FROM b GROUP BY Survived, bin, lmin, w
"""


def run_passenger_eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploration, each result table written to its own folder under ``out_dir``.

    Profiles the raw list, writes the cleaned list once and runs every later step on the
    stored copy, so the cleaning plan is not recomputed per analysis. Returns one row per
    written table with its row count.
    """
    out = out_dir or work_path(spark, "passenger_eda_report")
    raw = passengers(spark, data_dir)
    clean_path = f"{out}/cleaned"
    cleaning.clean_passengers(raw).write.mode("errorifexists").parquet(clean_path)
    clean_df = spark.read.parquet(clean_path)
    enc = encoded(clean_df)
    results = {
        "sample_rows": profiling.sample_rows(raw, "PassengerId"),
        "schema_profile": profiling.schema_profile(raw),
        "describe_numeric": profiling.describe_numeric(raw, NUMERIC_COLUMNS),
        "describe_categorical": profiling.describe_categorical(raw, TEXT_COLUMNS),
        "value_counts": profiling.value_counts(raw, TEXT_COLUMNS),
        "missing_before": profiling.missing_profile(raw),
        "missing_patterns": profiling.missing_patterns(raw, PATTERN_COLUMNS),
        "missing_after": profiling.missing_profile(clean_df),
        "box_stats": distributions.box_stats(clean_df, BOX_COLUMNS),
        "iqr_outliers_fare": cleaning.iqr_outliers(clean_df, "Fare"),
        "outlier_summary": cleaning.outlier_summary(clean_df, ["Age", "Fare"]),
        "correlation_matrix": stats.correlation_matrix(enc, CORRELATION_COLUMNS),
        "target_correlations": stats.target_correlations(enc, "Survived", CORRELATION_COLUMNS),
        "outcome_shares": stats.outcome_shares(clean_df, SHARE_COLUMNS, "Survived"),
        "outcome_counts": stats.outcome_counts(clean_df, COUNT_COLUMNS, "Survived"),
        "rate_by_deck": stats.rate_by_prefix(clean_df, "Cabin", "Survived"),
        "grouped_density_age": distributions.grouped_density(clean_df, "Age", "Survived"),
        "log_histogram_fare": distributions.log_histogram(clean_df, "Fare", "Survived"),
        "rate_by_band": stats.rate_by_band(clean_df, "Age", stats.AGE_BAND_EDGES, "Survived"),
        "outcome_rate": stats.outcome_rate(clean_df, ["Pclass", "Sex"], "Survived"),
        "crosstab": stats.crosstab(clean_df, ["Sex", "Pclass"], "Survived"),
        "chi_square": stats.chi_square(clean_df, SHARE_COLUMNS, "Survived"),
        "rate_by_family_size": stats.rate_by_sum(clean_df, ["SibSp", "Parch"], "Survived"),
    }
    written = []
    for name, df in results.items():
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    written.append(clean_df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("cleaned").alias("table_name"), "n_rows"))
    report = written[0]
    for w in written[1:]:
        report = report.unionByName(w)
    return report
