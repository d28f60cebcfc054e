"""Credit features, preprocessing, evaluation and models."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablelens.operators import credit, modeling
from tablelens.plans import credit_jobs as kj
from tablelens.sources.tables import CREDIT_FEATURES, MissingColumnsError
from tests.conftest import normalise

QUERIES_WITH_SQL = [
    "sentinel_counts",
    "replace_sentinels",
    "log1p_features",
    "align_features",
    "apply_feature_spec",
    "median_impute",
    "preprocess",
    "roc_auc",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(kj, f"run_{name}")(spark, sf001)
    assert normalise(got.collect()) == duck.rows(getattr(kj, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["median_impute", "apply_feature_spec", "preprocess"])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    got = getattr(kj, f"run_{name}")(spark, odd_dir)
    assert normalise(got.collect()) == duck_odd.rows(getattr(kj, f"{name.upper()}_SQL"))


def test_sentinel_nulls_equal_code_counts(spark, sf001):
    counts = {r["feature"]: r for r in kj.run_sentinel_counts(spark, sf001).collect()}
    replaced = kj.run_replace_sentinels(spark, sf001)
    nulls = replaced.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CREDIT_FEATURES]).first()
    for c in CREDIT_FEATURES:
        r = counts[c]
        assert nulls[c] == r["n_minus7"] + r["n_minus8"] + r["n_minus9"] + r["n_null"]
        assert r["n_valid"] + r["n_minus7"] + r["n_minus8"] + r["n_minus9"] + r["n_null"] == r["n_rows"]


def test_align_features_names_every_missing_column(spark, sf0001):
    batch = kj.requests(spark, sf0001).drop("MaxDelqEver", "NumInqLast6M").withColumn("extra", F.lit(1))
    with pytest.raises(MissingColumnsError) as err:
        credit.align_features(batch, CREDIT_FEATURES, keep=("request_id",))
    assert "MaxDelqEver" in str(err.value) and "NumInqLast6M" in str(err.value)
    full = kj.requests(spark, sf0001).select(*reversed(kj.requests(spark, sf0001).columns)).withColumn("extra", F.lit(1))
    assert credit.align_features(full, CREDIT_FEATURES, keep=("request_id",)).columns == ["request_id", *CREDIT_FEATURES]


def test_log_of_code_and_preprocessing_orders(spark):
    rows = [(1, *([10] * 23)), (2, *([-7] * 23)), (3, *([30] * 23))]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} int" for c in CREDIT_FEATURES))
    documented = credit.CreditPreprocessor(order="documented").fit(df)
    got = {r["id"]: r["ExternalRiskEstimate"] for r in credit.preprocess(df, documented, keep=("id",)).collect()}
    assert got[2] == pytest.approx((math.log1p(10) + math.log1p(30)) / 2)
    app = credit.CreditPreprocessor(order="app").fit(df)
    fitted = app.fitted_medians()["ExternalRiskEstimate"]
    assert fitted == 10.0
    got = {r["id"]: r["ExternalRiskEstimate"] for r in credit.preprocess(df, app, keep=("id",)).collect()}
    assert got[2] == pytest.approx(math.log1p(10))
    assert {r["ExternalRiskEstimate"] for r in credit.log1p_features(df.select("ExternalRiskEstimate")).collect()} == {
        math.log1p(10),
        None,
        math.log1p(30),
    }


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.choice([0.1, 0.2, 0.2, 0.5, 0.9, rng.random()]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs + [(None, 1), (0.3, None)], "s double, y int")
    got = modeling.roc_auc(df, "s", "y", buckets=8).first()["auc"]
    assert got == pytest.approx(_brute_auc(pairs))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", numBins=0)
    clean = df.na.drop().select(F.col("s"), F.col("y").cast("double").alias("y"))
    assert got == pytest.approx(evaluator.evaluate(clean))


def test_roc_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert modeling.roc_auc(df, "s", "y").first()["auc"] is None


def test_holdout_share_and_stability(spark, sf001):
    a = kj.run_holdout_split(spark, sf001).toPandas()
    b = kj.run_holdout_split(spark, sf001).toPandas()
    n = len(a)
    share = (a.split == "test").mean()
    assert abs(share - 0.2) <= 0.01 + 2 / math.sqrt(n)
    assert a.sort_values("applicant_id").split.tolist() == b.sort_values("applicant_id").split.tolist()


def test_stratified_folds_are_balanced(spark, sf001):
    folds = kj.run_stratified_folds(spark, sf001).toPandas()
    for _, g in folds.groupby("RiskPerformance"):
        sizes = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    assert folds.applicant_id.is_unique


@pytest.fixture(scope="module")
def published(spark, sf001):
    return kj.published_model(spark, sf001)


def test_model_quality_on_held_out_fifth(spark, sf001, published):
    _, test = kj.labelled_split(spark, sf001)
    assert modeling.test_auc(published, test).first()["auc"] >= 0.75


def test_score_batch_columns_and_labels(spark, sf001, published):
    scored = kj.run_score_batch(spark, sf001)
    assert scored.columns == ["request_id", *CREDIT_FEATURES, "prob_good", "prediction", "class"]
    rows = scored.collect()
    assert len(rows) == kj.requests(spark, sf001).count()
    for r in rows:
        assert 0.0 <= r["prob_good"] <= 1.0
        assert r["prediction"] == (1 if r["prob_good"] > 0.5 else 0)
        assert r["class"] == ("Good" if r["prediction"] == 1 else "Bad")
    summary = kj.run_score_summary(spark, sf001).first()
    assert summary["n"] == len(rows) and summary["n_good"] == sum(r["prediction"] for r in rows)
    hist = kj.run_probability_histogram(spark, sf001).collect()
    assert len(hist) == 20 and sum(h["n"] for h in hist) == len(rows)
    probs = kj.run_class_probabilities(spark, sf001).toPandas()
    per_row = probs.groupby(["request_id", "class"]).pct.first().unstack()
    assert ((per_row.Good + per_row.Bad) - 100).abs().max() < 1e-9
    assert probs.pct_label.str.match(r"^\d+\.\d%$").all()


def test_score_preview_takes_smallest_ids(spark, sf001, published):
    preview = [r["request_id"] for r in kj.run_score_preview(spark, sf001).collect()]
    ids = sorted(r["request_id"] for r in kj.requests(spark, sf001).select("request_id").collect())
    assert preview == ids[:10]


def test_roundtrip_scores_identically(spark, sf001, published, tmp_dir):
    rows = kj.run_model_roundtrip(spark, sf001, out_path=f"{tmp_dir}/model").collect()
    assert rows and all(r["prob_before"] == r["prob_after"] for r in rows)
    reloaded = PipelineModel.load(f"{tmp_dir}/model")
    stage = reloaded.stages[0]
    assert stage.getOrDefault(stage.order) == "documented"
    assert list(stage.fitted_medians()) == CREDIT_FEATURES


def test_model_selection_and_batch_scoring(spark, sf001, tmp_dir):
    candidates = {r.model: r.auc for r in kj.run_credit_model_training(spark, sf001, out_path=f"{tmp_dir}/model").collect()}
    assert candidates.keys() == {"boosted_default", "boosted_tuned", "forest"} and min(candidates.values()) >= 0.75
    grid = kj.run_grid_search(spark, sf001).collect()
    assert [r.params for r in grid] == [f"depth={d},rate={r}" for d in (3, 4, 5) for r in (0.05, 0.1)]
    assert min(r.mean_auc for r in grid) >= 0.7 and [r.mean_auc for r in grid if r.is_best] == [max(r.mean_auc for r in grid)]
    # Batch scoring uses the selected model, and exports what it returns.
    exported = kj.run_credit_batch_scoring(spark, sf001, out_dir=f"{tmp_dir}/scoring")
    direct = modeling.score_batch(kj.requests(spark, sf001), PipelineModel.load(f"{tmp_dir}/model"), keep=("request_id",))
    assert normalise(exported.collect()) == normalise(direct.collect())
    header = spark.read.text(f"{tmp_dir}/scoring/predictions").first()["value"]
    assert header.startswith("request_id,ExternalRiskEstimate")


def test_compare_models(spark, sf001, published):
    rows = sorted(kj.run_compare_models(spark, sf001).collect(), key=lambda r: r["rank"])
    assert {r.model for r in rows} == {"boosted_default", "boosted_tuned", "forest"} and rows[0]["rank"] == 1
    base = next(r.auc for r in rows if r.model == "boosted_default")
    assert all(r.auc >= 0.75 and r.gain_vs_default == pytest.approx(r.auc / base - 1) for r in rows)


def test_train_forest_quality(spark, sf001):
    row = kj.run_train_forest(spark, sf001).first()
    assert row["auc"] >= 0.75
    assert row["n_train"] + row["n_test"] == kj.applicants(spark, sf001).count()


def test_models_trained_together_equal_those_trained_alone(spark):
    from tablelens.operators.boosting import Run, train_together

    import numpy as np

    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 3))
    label = (x[:, 0] + 0.5 * x[:, 1] ** 2 + draw.normal(size=3000) > 0.5).astype(float)
    data = [(i, *map(float, row), y, i % 3) for i, (row, y) in enumerate(zip(x, label.tolist()))]
    data += [(4000 + i, None, 0.0, None, 1.0, 0) for i in range(5)]
    rows = spark.createDataFrame(data, "id long, a double, b double, c double, label double, fold int").repartition(4)
    fills = {None: [0.0] * 3, 1: [0.1] * 3}
    runs = [Run(depth=3, rounds=6), Run(depth=2, rate=0.3, rounds=4, row_share=0.7, feature_share=0.7, fold=1)]
    together, left_out = train_together(rows, ["a", "b", "c"], runs, fills)
    alone = [train_together(rows, ["a", "b", "c"], [run], fills)[0][0] for run in runs]
    assert [m.getOrDefault(m.trees) for m in together] == [m.getOrDefault(m.trees) for m in alone]
    # The fitted stage gives the left-out rows the scores that training kept for them.
    scored = together[1].transform(rows.where("fold = 1")).select("probability").collect()
    kept = sorted(1 / (1 + np.exp(-r.score)) for r in left_out.collect())
    assert np.allclose(sorted(r.probability[1] for r in scored), kept)
    # A plain search for the first split of the first tree: the gain of halving at any cut.
    best = max(((f, c) for f in range(3) for c in np.quantile(x[:, f], np.arange(1, 32) / 32)), key=lambda fc: _gain(x[:, fc[0]] <= fc[1], label))
    import json

    feature, cut, _ = json.loads(together[0].getOrDefault(together[0].trees))[0]
    assert feature[0] == best[0] and abs(cut[0] - best[1]) < 0.05


def test_training_sends_only_splits_to_the_spark_driver(spark, monkeypatch):
    """Forty models on made-up rows; the sums of one tree level take more than the 300 kB allowed here."""
    from tablelens import session
    from tablelens.operators.boosting import Run, train_together

    columns = [((F.xxhash64("id", F.lit(i)) % 1000) / 1000.0).alias(f) for i, f in enumerate("abc")]
    rows = spark.range(2000).select("id", *columns).withColumns({"label": (F.col("a") + F.col("b") > 0.2).cast("double"), "fold": F.lit(0)}).repartition(4)
    runs = [Run(depth=4, rate=0.01 * i, rounds=2) for i in range(1, 41)]
    train = lambda: [m.getOrDefault(m.trees) for m in train_together(rows, ["a", "b", "c"], runs, {None: [0.0] * 3})[0]]
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "300k")
    try:
        in_one_task = train()
        monkeypatch.setattr(session, "ROWS_PER_BLOCK", 300)
        assert train() == in_one_task
    finally:
        conf.remove("spark.driver.maxResultSize")


def test_training_uses_all_cores_for_rows_of_one_part(spark, monkeypatch):
    """Made-up applicants in one part; what the classifier and the boosted trees get must come in several."""
    from pyspark.ml import Estimator
    from pyspark.ml.feature import VectorAssembler

    from tablelens import session
    from tablelens.operators import modeling

    parts = []

    class Counting(Estimator):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return VectorAssembler(inputCols=["features"], outputCol="again")

    def train(rows, features, runs, fills, seed):
        parts.append(rows.rdd.getNumPartitions())
        return [VectorAssembler(inputCols=["x_" + features[0]], outputCol="again")], None

    monkeypatch.setattr(session, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(modeling, "train_together", train)
    features = [(F.col("id") * (i + 3) % 50).cast("int").alias(f) for i, f in enumerate(CREDIT_FEATURES)]
    rows = spark.range(0, 600, 1, 1).select("id", (F.col("id") % 2).cast("double").alias("label"), *features)
    modeling.fit_model(rows, Counting())
    modeling.fit_boosted(rows, "id", {"one": modeling.TUNED_BOOSTING})
    assert parts == [2, 2]


def test_training_rows_are_stored_in_small_parts(spark):
    """Made-up rows; parts of many megabytes take several times as long to reach Python."""
    from tablelens.operators.boosting import binned

    rows = spark.range(20_000).select("id", (F.col("id") % 97).cast("double").alias("a"), (F.col("id") % 2).alias("label"), F.lit(0).alias("fold"))
    _, state = binned(rows, ["a"], 40, 1)
    sizes = state.map(lambda part: (len(part.label), part.scores.nbytes)).collect()
    assert sum(n for n, _ in sizes) == 20_000 and max(size for _, size in sizes) <= 200_000


def test_forest_learns_from_other_folds_only(spark, monkeypatch):
    """Made-up rows: the labels of fold 1 are turned around in one of two tables, which must not matter to its forest."""
    from tablelens import session
    from tablelens.operators.boosting import binned, bins_of
    from tablelens.operators.forest import train_forest

    columns = [((F.xxhash64("id", F.lit(i)) % 1000) / 1000.0).alias(f) for i, f in enumerate("abc")]
    rows = spark.range(4000).select("id", *columns, (F.col("id") % 4).alias("fold")).withColumn("label", (F.col("a") > F.col("b")).cast("int"))
    turned = rows.withColumn("label", F.when(F.col("fold") == 1, 1 - F.col("label")).otherwise(F.col("label")))

    def forest(df, fold):
        cuts, state = binned(df, ["a", "b", "c"], 0, 5)
        return train_forest(state, ["a", "b", "c"], cuts, bins_of([0.0] * 3, cuts), fold, trees=10, depth=5)

    grown = lambda df, fold: (model := forest(df, fold)).getOrDefault(model.trees)
    alone = grown(rows, 1)
    assert grown(turned, 1) == alone and grown(turned, None) != grown(rows, None)
    monkeypatch.setattr(session, "ROWS_PER_BLOCK", 600)
    assert grown(rows, 1) == alone
    scored = forest(rows, 1).transform(rows.where("fold = 1")).select(modeling.prob_good().alias("p"), "label")
    assert modeling.roc_auc(scored, "p", "label").first()["auc"] > 0.95


def test_medians_of_parts(spark):
    """Made-up values with ties, nulls and a column without values, against Python's median."""
    from statistics import median

    from tablelens.functions.quantiles import medians

    values = [(i % 4, float(i * 7 % 11) if i % 5 else None, None) for i in range(41)]
    df = spark.createDataFrame(values, "fold int, x double, y double")
    got = medians(df, ["x", "y"], [F.lit(True), F.col("fold") != 1, F.col("fold") == 9])
    present = [(fold, x) for fold, x, _ in values if x is not None]
    assert got == [{"x": median(x for _, x in present)}, {"x": median(x for fold, x in present if fold != 1)}, {}]


def _gain(left, label):
    side = lambda rows: (label[rows] - 0.5).sum() ** 2 / (0.25 * rows.sum() + 1)
    return side(left) + side(~left)


def test_auc_without_rows_is_null(spark):
    from tablelens.operators.modeling import roc_auc

    assert [r.auc for r in roc_auc(spark.createDataFrame([], "s double, y int"), "s", "y").collect()] == [None]
