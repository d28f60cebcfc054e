"""Passenger exploration: agreement with SQL, with pandas, and hand-computed edge cases."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tablelens.functions.distributions import chi2_sf
from tablelens.operators import cleaning, distributions, profiling, stats
from tablelens.plans import passenger_jobs as pj
from tests.conftest import normalise

QUERIES_WITH_SQL = [
    "schema_profile",
    "describe_numeric",
    "describe_categorical",
    "value_counts",
    "missing_profile",
    "missing_patterns",
    "clean_passengers",
    "fill_age_by_group",
    "iqr_outliers",
    "outlier_summary",
    "encode_values",
    "one_hot",
    "correlation_matrix",
    "target_correlations",
    "outcome_shares",
    "outcome_counts",
    "rate_by_prefix",
    "outcome_rate",
    "crosstab",
    "rate_by_band",
    "rate_by_sum",
    "box_stats",
    "grouped_density",
    "log_histogram",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(pj, f"run_{name}")(spark, sf001)
    assert normalise(got.collect()) == duck.rows(getattr(pj, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["describe_categorical", "clean_passengers", "fill_age_by_group", "crosstab", "box_stats", "missing_profile"])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    got = getattr(pj, f"run_{name}")(spark, odd_dir)
    assert normalise(got.collect()) == duck_odd.rows(getattr(pj, f"{name.upper()}_SQL"))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = profiling.describe_numeric(df, ["x"]).first()
    assert (row["count"], row["q25"], row["q50"], row["q75"]) == (4, 1.75, 2.5, 3.25)
    filled = cleaning.fill_median(df, ["x"]).collect()
    assert sorted(r["x"] for r in filled) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b")], "x double, y string")
    assert [r["x"] for r in cleaning.fill_median(df, ["x"]).collect()] == [None, None]
    row = profiling.describe_numeric(df, ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["std"] is None


def test_describe_numeric_matches_pandas(spark, sf001):
    raw = pj.passengers(spark, sf001)
    pdf = raw.toPandas()
    got = {r["column"]: r for r in profiling.describe_numeric(raw, pj.NUMERIC_COLUMNS).collect()}
    for c in pj.NUMERIC_COLUMNS:
        s = pdf[c].astype("float64")
        assert got[c]["count"] == s.count()
        assert got[c]["mean"] == pytest.approx(s.mean())
        assert got[c]["std"] == pytest.approx(s.std())
        assert got[c]["q25"] == pytest.approx(s.quantile(0.25))
        assert got[c]["q75"] == pytest.approx(s.quantile(0.75))


def test_mode_ties_take_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    row = profiling.describe_categorical(df, ["s"]).first()
    assert (row["count"], row["n_unique"], row["top"], row["freq"]) == (4, 2, "a", 2)


def test_value_counts_shares_sum_to_one(spark, sf001):
    got = profiling.value_counts(pj.passengers(spark, sf001), pj.TEXT_COLUMNS).toPandas()
    for _, g in got.groupby("column"):
        assert g["share"].sum() == pytest.approx(1.0)


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("S",), ("C",), ("Q",), (None,)], "Embarked string")
    out = cleaning.one_hot(df, "Embarked", "Emb", ["C", "Q", "S"])
    assert out.columns == ["Embarked", "Emb_Q", "Emb_S"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([("S", 0, 1), ("C", 0, 0), ("Q", 1, 0), (None, 0, 0)], key=repr)


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["col_x"], r["col_y"]): r["r"] for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_rates_round_half_to_even(spark):
    df = spark.createDataFrame([(1 if i == 0 else 0, "A1") for i in range(16)], "Survived int, Cabin string")
    row = stats.rate_by_prefix(df, "Cabin", "Survived").first()
    assert (row["deck"], row["n"], row["rate_pct"]) == ("A", 16, 6.2)


def test_chi_square_with_continuity_correction(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 15
    df = spark.createDataFrame(rows, "g string, Survived int")
    row = stats.chi_square(df, ["g"], "Survived").first()
    assert row["dof"] == 1
    assert row["chi2"] == pytest.approx(6.752232, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.009363, abs=1e-6)
    assert row["significant"] is True


def test_chi_square_includes_zero_cells_and_odd_dof(spark):
    rows = [("a", 0)] * 5 + [("b", 0)] * 3 + [("b", 1)] * 4 + [("c", 1)] * 6
    df = spark.createDataFrame(rows, "g string, Survived int")
    row = stats.chi_square(df, ["g"], "Survived").first()
    table = [[5, 0], [3, 4], [0, 6]]
    n = 18
    rt = [sum(r) for r in table]
    ct = [sum(c) for c in zip(*table)]
    chi2 = sum((table[i][j] - rt[i] * ct[j] / n) ** 2 / (rt[i] * ct[j] / n) for i in range(3) for j in range(2))
    assert row["dof"] == 2 and row["chi2"] == pytest.approx(chi2)
    assert row["p_value"] == pytest.approx(math.exp(-chi2 / 2))


def test_chi2_tail_odd_dof_matches_erfc():
    for x in (0.3, 2.0, 7.5):
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)))
        assert chi2_sf(x, 3) == pytest.approx(math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2))
    assert chi2_sf(0.0, 0) == 1.0


def test_crosstab_has_zero_cells(spark):
    df = spark.createDataFrame([("m", 1, 0), ("m", 1, 0), ("f", 1, 1), ("f", 2, 0)], "Sex string, Pclass int, Survived int")
    got = {(r["Sex"], r["Pclass"], r["Survived"]): (r["n"], r["pct"]) for r in stats.crosstab(df, ["Sex", "Pclass"], "Survived").collect()}
    assert got[("m", 1, 1)] == (0, 0.0)
    assert got[("m", 1, 0)] == (2, 100.0)
    assert len(got) == 6


def test_density_integrates_to_one(spark, sf001):
    dens = pj.run_grouped_density(spark, sf001).toPandas()
    for _, g in dens.groupby("Survived"):
        g = g.sort_values("i")
        area = sum((x1 - x0) * (d0 + d1) / 2 for x0, x1, d0, d1 in zip(g.x[:-1], g.x[1:], g.density[:-1], g.density[1:]))
        assert area == pytest.approx(1.0, abs=0.05)


def test_density_matches_brute_force(spark):
    values = [1.0, 2.0, 2.0, 5.0]
    df = spark.createDataFrame([(0, v) for v in values] + [(1, 3.0)], "g int, x double")
    got = distributions.grouped_density(df, "x", "g", grid=5).orderBy("i").collect()
    s = pd.Series(values).std()
    h = s * len(values) ** (-0.2)
    lo, hi = min(values) - 2 * h, max(values) + 2 * h
    for r in got:
        x = lo + r["i"] * (hi - lo) / 4
        want = sum(math.exp(-(((x - a) / h) ** 2) / 2) for a in values) / (len(values) * h * math.sqrt(2 * math.pi))
        assert r["g"] == 0 and r["x"] == pytest.approx(x) and r["density"] == pytest.approx(want)


def test_log_histogram_single_value_is_one_bin(spark):
    df = spark.createDataFrame([(0, 7.0), (1, 7.0), (1, 0.0)], "Survived int, Fare double")
    got = sorted(tuple(r) for r in distributions.log_histogram(df, "Fare", "Survived").collect())
    assert [(r[0], r[1], r[4]) for r in got] == [(0, 1, 1), (1, 1, 1)]


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.05,), (0.999,)], "p double")
    got = {r["bin"]: r["n"] for r in distributions.histogram(df, "p", bins=20).collect()}
    assert len(got) == 20 and got[1] == 1 and got[2] == 1 and got[20] == 2 and sum(got.values()) == 4


def test_sample_rows_is_stable_and_distinct(spark, sf001):
    a = [r["PassengerId"] for r in pj.run_sample_rows(spark, sf001).collect()]
    b = [r["PassengerId"] for r in pj.run_sample_rows(spark, sf001).collect()]
    assert len(a) == 20 and len(set(a)) == 20 and sorted(a) == sorted(b)


def test_clean_passengers_laws(spark, sf001):
    raw = pj.passengers(spark, sf001)
    cleaned = cleaning.clean_passengers(raw)
    assert cleaned.count() == raw.where("Embarked IS NOT NULL").count()
    missing = {r["column"]: r["n_missing"] for r in profiling.missing_profile(cleaned).collect()}
    assert missing["Age"] == missing["Cabin"] == missing["Embarked"] == 0


def test_eda_report_writes_every_table(spark, sf0001, tmp_dir):
    report = {r["table_name"]: r["n_rows"] for r in pj.run_passenger_eda_report(spark, sf0001, out_dir=f"{tmp_dir}/eda").collect()}
    assert report["chi_square"] == 3 and report["correlation_matrix"] == 81 and "cleaned" in report


@pytest.mark.parametrize("seed", [3, 8])
def test_exact_quantiles_equal_spark_percentile(spark, seed):
    import random

    from pyspark.sql import functions as F

    from tablelens.functions.quantiles import exact_quantiles

    rng = random.Random(seed)
    rows = [(rng.choice([None, rng.random() * 100, float(rng.randint(0, 20))]), float(rng.randint(0, 3))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["column"]: r["q"] for r in exact_quantiles(df, ["a", "b"], probs).collect()}
    want = df.agg(*[F.percentile(F.col(c), F.array(*[F.lit(p) for p in probs])).alias(c) for c in "ab"]).first()
    for c in "ab":
        assert got[c] == pytest.approx(want[c])


def test_rate_ties_round_to_even(spark):
    from tablelens.operators.stats import rate_by_prefix

    rows = [("A1", 1)] * 23 + [("A2", 0)] * 57  # 28.75 %
    got = rate_by_prefix(spark.createDataFrame(rows, "Cabin string, Survived int"), "Cabin", "Survived").first()
    assert got.rate_pct == 28.8


def test_median_of_whole_numbers_may_lie_between_them(spark):
    from tablelens.operators.cleaning import fill_median

    filled = fill_median(spark.createDataFrame([(1,), (2,), (None,)], "x int"), ["x"])
    assert sorted(r.x for r in filled.collect()) == [1.0, 1.5, 2.0]


def test_quantiles_of_long_columns_and_groups(spark):
    from pyspark.sql import functions as F

    from tablelens.functions.quantiles import exact_quantiles, group_quantiles

    # Most rows share one value; the others are all distinct.
    x = F.when(F.col("id") % 10 < 7, 5.0).otherwise(F.hash("id") / 1e6)
    df = spark.range(60_000).select(x.alias("x"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]
    exact = F.percentile("x", F.array(*map(F.lit, probs))).alias("q")
    assert exact_quantiles(df, ["x"], probs).first()["q"] == pytest.approx(df.agg(exact).first()["q"])
    got = {r["g"]: r["q"] for r in group_quantiles(df, "g", "x", probs).collect()}
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(exact).collect()}
    assert got.keys() == want.keys() == {None, 1, 2} and all(got[g] == pytest.approx(want[g]) for g in want)


def test_group_medians_fall_back_to_the_whole_column(spark):
    rows = [(1, "a", 1.0), (2, "a", 4.0), (3, "a", None), (4, "b", float("nan")), (5, None, None), (6, None, 10.0)]
    filled = cleaning.fill_group_median(spark.createDataFrame(rows, "id int, g string, x double"), "x", "g").collect()
    assert sorted((r.id, r.x, r.x_filled) for r in filled) == [(1, 1.0, False), (2, 4.0, False), (3, 2.5, True), (4, 4.0, True), (5, 4.0, True), (6, 10.0, False)]
    nothing = cleaning.fill_group_median(spark.createDataFrame([(1, "a", None)], "id int, g string, x double"), "x", "g").first()
    assert nothing.x is None and nothing.x_filled is False


def test_survival_model_laws(spark, sf001):
    rows = pj.run_survival_model(spark, sf001).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, pj.run_survival_model(spark, sf001).collect()))
    assert len({(r.model, r.factor) for r in rows}) == len(rows) == 14
    for model in {r.model for r in rows}:
        own = [r for r in rows if r.model == model]
        assert len({r.auc for r in own}) == 1 and own[0].auc >= 0.65
        assert max(own, key=lambda r: r.importance).factor == "Sex"


def test_survival_model_after_an_observed_query(spark, sf0001):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    assert len(pj.run_survival_model(spark, sf0001).collect()) == 14


def test_density_from_moments_equals_the_plain_sum(spark):
    import numpy as np

    x = np.concatenate([np.random.default_rng(2).normal(size=2000), [12.0]])
    df = spark.createDataFrame([(float(v), "a") for v in x], "x double, g string")
    got = distributions.grouped_density(df, "x", "g", grid=40).toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    want = np.exp(-0.5 * ((got.x.to_numpy()[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.abs(got.density - want).max() < 1e-9


def test_correlations_of_many_columns_with_gaps(spark):
    import numpy as np

    draw = np.random.default_rng(4)
    table = pd.DataFrame(draw.normal(1e6, 3, size=(400, 30)) + draw.normal(size=(400, 1)) * 4, columns=[f"c{i}" for i in range(30)])
    table = table.mask(draw.random(table.shape) < 0.3).assign(one=7.7)
    got = stats.correlation_matrix(spark.createDataFrame(table).repartition(3), list(table.columns)).toPandas().pivot(index="col_x", columns="col_y", values="r")
    want = table.corr(min_periods=2).loc[got.index, got.columns]
    assert got.isna().equals(want.isna()) and np.nanmax(np.abs(got - want)) < 1e-9
