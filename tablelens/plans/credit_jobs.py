"""Credit jobs: feature checks, preprocessing, training, model selection and batch scoring.

Each job reads ``applicants`` (labelled training data) and/or ``score_requests`` (batches to
score) under ``data_dir``. Models are fitted on the training four fifths of the applicants, once per
session; they are remembered by a checksum of those rows, so new applicants mean new models.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablelens.operators import credit, modeling
from tablelens.operators.boosting import Run
from tablelens.operators.distributions import histogram
from tablelens.session import work_path
from tablelens.sources.csv import read_csv, write_csv
from tablelens.sources.tables import CREDIT_FEATURES, read_table, table_path

_F = CREDIT_FEATURES
_FITTED: dict[tuple, object] = {}
_LOCK = threading.RLock()


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch to score as stored; the operators check the features and drop other columns."""
    return spark.read.parquet(table_path(data_dir, "score_requests"))


def labelled_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test applicants (one fifth held out), with the 0/1 label."""
    split = modeling.holdout_split(modeling.with_label(applicants(spark, data_dir)), "applicant_id", 0.2)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _once(train: DataFrame, what: str, fit: Callable[[], object]) -> object:
    """``fit()``, remembered by the application and the training rows themselves."""
    rows = train.agg(F.count("*"), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)"))).first()
    key = (train.sparkSession.sparkContext.applicationId, what, *rows)
    with _LOCK:
        if key not in _FITTED:
            _FITTED[key] = fit()
        return _FITTED[key]


def published_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The boosted-tree model with the published settings, fitted on the training applicants."""
    train, _ = labelled_split(spark, data_dir)
    return _once(train, "published", lambda: modeling.fit_boosted(train, "applicant_id", {"published": modeling.TUNED_BOOSTING})[0]["published"])


def forest_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The random forest, fitted on the training applicants."""
    train, _ = labelled_split(spark, data_dir)
    return _once(train, "forest", lambda: modeling.fit_forest(train, "applicant_id")[0])


def searched_boosting(spark: SparkSession, data_dir: str) -> tuple[dict[str, PipelineModel], dict[str, list[float]]]:
    """Models and fold AUCs of the whole grid and of the default settings, trained together."""
    train, _ = labelled_split(spark, data_dir)
    return _once(train, "grid", lambda: modeling.fit_boosted(train, "applicant_id", {**modeling.grid(), "boosted_default": Run()}, k=5))


def stored_model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    """The model saved at ``model_path``; without a path, the one that is selected and saved for these applicants."""
    return PipelineModel.load(model_path or selected_model(spark, data_dir)[0])


def _sql_features(expr) -> str:
    return ", ".join(expr(c) for c in _F)


def run_sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each missing code and of nulls per credit feature."""
    return credit.sentinel_counts(applicants(spark, data_dir))


SENTINEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, COUNT(*) FILTER (WHERE {c} = -7) AS n_minus7, COUNT(*) FILTER (WHERE {c} = -8) AS n_minus8,
       COUNT(*) FILTER (WHERE {c} = -9) AS n_minus9, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (-7, -8, -9)) AS n_valid, COUNT(*) AS n_rows
FROM applicants"""
    for c in _F
)


def run_replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with the missing codes -7, -8 and -9 turned into nulls."""
    return credit.replace_sentinels(applicants(spark, data_dir))


REPLACE_SENTINELS_SQL = (
    "SELECT applicant_id, "
    + _sql_features(lambda c: f"CASE WHEN {c} IN (-7, -8, -9) THEN NULL ELSE {c} END AS {c}")
    + ", RiskPerformance FROM applicants"
)


def run_log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant features as ln(1 + x) after the missing codes are removed."""
    return credit.log1p_features(credit.replace_sentinels(applicants(spark, data_dir)))


_LOG_EXPR = "CASE WHEN {c} IN (-7, -8, -9) OR {c} <= -1 THEN NULL ELSE ln(1 + {c}::DOUBLE) END"

LOG1P_FEATURES_SQL = (
    "SELECT applicant_id, " + _sql_features(lambda c: _LOG_EXPR.format(c=c) + f" AS {c}") + ", RiskPerformance FROM applicants"
)


def run_align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request batch checked for all 23 features, reordered, extras dropped."""
    return credit.align_features(requests(spark, data_dir), _F, keep=("request_id",))


ALIGN_FEATURES_SQL = f"SELECT request_id, {', '.join(_F)} FROM score_requests"


def run_apply_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with absent features set to form defaults and a count of out-of-range values."""
    return credit.apply_feature_spec(requests(spark, data_dir), keep=("request_id",))


APPLY_FEATURE_SPEC_SQL = (
    "SELECT request_id, "
    + ", ".join(f"COALESCE({c}, {d}) AS {c}" for c, d in zip(_F, credit.FORM_DEFAULTS))
    + ", CAST("
    + " + ".join(f"CAST(COALESCE({c}, {d}) < 0 OR COALESCE({c}, {d}) > {m} AS INTEGER)" for c, d, m in zip(_F, credit.FORM_DEFAULTS, credit.FORM_MAXIMA))
    + " AS INTEGER) AS n_out_of_range FROM score_requests"
)


def run_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians of the code-free applicant features, applied to the code-free request batch.

    The fitted medians are stored with the feature order next to the job's output.
    """
    train = credit.replace_sentinels(applicants(spark, data_dir))
    medians = credit.exact_medians(train, _F)
    store = work_path(spark, "median_impute")
    spark.createDataFrame([(i, c, medians[c]) for i, c in enumerate(_F)], "position int, feature string, median double").coalesce(
        1
    ).write.parquet(f"{store}/medians")
    batch = credit.replace_sentinels(requests(spark, data_dir).select("request_id", *_F))
    return credit.fill_medians(batch, medians)


MEDIAN_IMPUTE_SQL = (
    "WITH m AS (SELECT "
    + _sql_features(lambda c: f"median(CASE WHEN {c} IN (-7, -8, -9) THEN NULL ELSE {c} END) AS {c}")
    + " FROM applicants) SELECT r.request_id, "
    + _sql_features(lambda c: f"COALESCE(CASE WHEN r.{c} IN (-7, -8, -9) THEN NULL ELSE r.{c} END::DOUBLE, m.{c}) AS {c}")
    + " FROM score_requests r, m"
)


def run_preprocess(spark: SparkSession, data_dir: str, order: str = "documented") -> DataFrame:
    """Requests prepared for the model with medians learned on all applicants."""
    fitted = credit.CreditPreprocessor(order=order).fit(applicants(spark, data_dir))
    return credit.preprocess(requests(spark, data_dir), fitted, keep=("request_id",))


PREPROCESS_SQL = (
    "WITH m AS (SELECT "
    + _sql_features(lambda c: f"median({_LOG_EXPR.format(c=c)}) AS {c}")
    + " FROM applicants) SELECT r.request_id, "
    + _sql_features(lambda c: f"COALESCE({_LOG_EXPR.format(c='r.' + c)}, m.{c}) AS {c}")
    + " FROM score_requests r, m"
)


def run_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant assigned to train or test, one fifth held out, by a seeded hash."""
    return modeling.holdout_split(applicants(spark, data_dir), "applicant_id", 0.2).select("applicant_id", "split")


def run_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds per applicant that keep the Good/Bad balance."""
    return modeling.stratified_folds(applicants(spark, data_dir), "applicant_id", "RiskPerformance", k=5).select(
        "applicant_id", "RiskPerformance", "fold"
    )


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the raw external risk estimate (codes and nulls left out) against the Good label."""
    a = modeling.with_label(applicants(spark, data_dir))
    scored = a.where(F.col("ExternalRiskEstimate").isNotNull() & ~F.col("ExternalRiskEstimate").isin(-7, -8, -9))
    return modeling.roc_auc(scored, "ExternalRiskEstimate", modeling.LABEL)


ROC_AUC_SQL = """
WITH d AS (
  SELECT ExternalRiskEstimate::DOUBLE AS s, CASE WHEN RiskPerformance = 'Good' THEN 1 ELSE 0 END AS y
  FROM applicants WHERE ExternalRiskEstimate IS NOT NULL AND ExternalRiskEstimate NOT IN (-7, -8, -9)
), r AS (SELECT s, y, RANK() OVER (ORDER BY s) + (COUNT(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM d)
SELECT (SUM(rk) FILTER (WHERE y = 1) - COUNT(*) FILTER (WHERE y = 1) * (COUNT(*) FILTER (WHERE y = 1) + 1) / 2.0)
       / NULLIF(COUNT(*) FILTER (WHERE y = 1)::DOUBLE * COUNT(*) FILTER (WHERE y = 0), 0) AS auc
FROM r
"""


def _held_out_report(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    train, test = labelled_split(spark, data_dir)
    counts = train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(test.agg(F.count(F.lit(1)).alias("n_test")))
    return counts.crossJoin(modeling.test_auc(model, test))


def run_train_boosted(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Boosted trees with the published settings; saves the fitted model; reports held-out AUC."""
    model = published_model(spark, data_dir)
    model.write().overwrite().save(out_path or work_path(spark, "boosted_model"))
    return _held_out_report(spark, data_dir, model)


def run_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest candidate on the same split, with its held-out AUC."""
    return _held_out_report(spark, data_dir, forest_model(spark, data_dir))


def _test_aucs(spark: SparkSession, data_dir: str, models: dict[str, PipelineModel]) -> DataFrame:
    """``model, auc`` on the test fifth, for models fitted on the same training rows."""
    _, test = labelled_split(spark, data_dir)
    reports = [modeling.test_auc(model, test).select(F.lit(name).alias("model"), "auc") for name, model in models.items()]
    return reduce(DataFrame.unionByName, reports)


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default boosted trees, tuned boosted trees and a random forest on the same split."""
    train, _ = labelled_split(spark, data_dir)
    default = _once(train, "default", lambda: modeling.fit_boosted(train, "applicant_id", {"boosted_default": Run()})[0])
    table = _test_aucs(spark, data_dir, default | {"boosted_tuned": published_model(spark, data_dir), "forest": forest_model(spark, data_dir)}).checkpoint()
    base = table.where(F.col("model") == "boosted_default").select(F.col("auc").alias("__base"))
    gain = F.when(F.col("model") == "boosted_default", F.lit(0.0)).otherwise(F.col("auc") / F.col("__base") - 1)
    rank = F.rank().over(Window.orderBy(F.desc("auc"))).cast("int")
    return table.crossJoin(F.broadcast(base)).select("model", "auc", gain.alias("gain_vs_default"), rank.alias("rank"))


def run_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified five-fold cross-validated AUC of boosted trees over depth 3-5 and rate 0.05/0.1."""
    _, aucs = searched_boosting(spark, data_dir)
    means, best = modeling.best_of({name: aucs[name] for name in modeling.grid()})
    return spark.createDataFrame([(name, auc, name == best) for name, auc in means.items()], "params string, mean_auc double, is_best boolean")


def selected_model(spark: SparkSession, data_dir: str, out_path: str | None = None) -> tuple[str, dict[str, PipelineModel]]:
    """Where the selected model is saved, and all candidates.

    The candidate with the best mean AUC over five folds of the training rows wins; the test fifth
    has no say. It is saved as one unit with its medians, feature order and preprocessing order.
    """
    train, _ = labelled_split(spark, data_dir)

    def select() -> tuple[str, dict[str, PipelineModel]]:
        boosted, aucs = searched_boosting(spark, data_dir)
        forest, forest_aucs = modeling.fit_forest(train, "applicant_id", k=5)
        _, tuned = modeling.best_of({name: aucs[name] for name in modeling.grid()})
        models = {"boosted_default": boosted["boosted_default"], "boosted_tuned": boosted[tuned], "forest": forest}
        _, winner = modeling.best_of({"boosted_tuned": aucs[tuned], "boosted_default": aucs["boosted_default"], "forest": forest_aucs})
        path = work_path(spark, "credit_model")
        models[winner].write().save(path)
        return path, models

    path, models = _once(train, "selected", select)
    if out_path:
        PipelineModel.load(path).write().overwrite().save(out_path)
    return path, models


def run_credit_model_training(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Select the credit model by cross-validation, save it, and report all candidates on the test fifth."""
    return _test_aucs(spark, data_dir, selected_model(spark, data_dir, out_path)[1])


def run_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request scored with the published model: probability, 0/1 prediction and label."""
    return modeling.score_batch(requests(spark, data_dir), published_model(spark, data_dir), keep=("request_id",))


def run_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and Bad percentages per scored request, with display labels."""
    return modeling.class_probabilities(run_score_batch(spark, data_dir), "request_id")


def run_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored, rows predicted Good and their share."""
    return modeling.score_summary(run_score_batch(spark, data_dir))


def run_score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten scored requests with the smallest ids."""
    return modeling.score_preview(run_score_batch(spark, data_dir), "request_id", n=10)


def run_probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of the predicted probability of Good over the scored batch."""
    return histogram(run_score_batch(spark, data_dir), "prob_good", bins=20, lo=0.0, hi=1.0)


def run_credit_batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the request batch with a stored model; export predictions as CSV with summary and histogram.

    Loads the model saved at ``model_path``, or else the one that model selection saved for the
    stored applicants. Writes ``predictions`` (CSV with header), ``summary`` and ``histogram``
    under ``out_dir`` and returns the scored rows as exported.
    """
    model = stored_model(spark, data_dir, model_path)
    out = out_dir or work_path(spark, "credit_batch_scoring")
    scored = modeling.score_batch(requests(spark, data_dir), model, keep=("request_id",))
    write_csv(scored, f"{out}/predictions")
    exported = read_csv(spark, f"{out}/predictions", schema=scored.schema, null_tokens=(), table="predictions")
    modeling.score_summary(exported).write.parquet(f"{out}/summary")
    histogram(exported, "prob_good", bins=20).write.parquet(f"{out}/histogram")
    return exported


def run_csv_scoring(spark: SparkSession, data_dir: str, csv_path: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score a CSV of applicants that has the 23 features in any order; other columns are dropped.

    Whole numbers may be written as 70.0. Anything else that isn't one stops the job with an error.
    Writes ``predictions`` (CSV with header) and ``summary`` under ``out_dir``.
    """
    features = StructType([StructField(c, IntegerType()) for c in _F])
    batch = read_csv(spark, csv_path, schema=features, table="uploaded applicants")
    scored = modeling.score_batch(batch, stored_model(spark, data_dir, model_path))
    out = out_dir or work_path(spark, "csv_scoring")
    write_csv(scored, f"{out}/predictions")
    modeling.score_summary(scored).write.parquet(f"{out}/summary")
    return scored


def run_form_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score submitted forms: untouched fields take their defaults, values out of bounds are refused."""
    forms = credit.refused_fields(credit.apply_feature_spec(requests(spark, data_dir), keep=("request_id",)))
    scored = modeling.score_batch(forms, stored_model(spark, data_dir, model_path), keep=("request_id", "refused_fields"))
    accepted = F.col("refused_fields").isNull()
    return scored.select(
        "request_id", accepted.alias("accepted"), "refused_fields",
        F.when(accepted, F.col("prob_good")).alias("prob_good"), F.when(accepted, F.col("class")).alias("class"),
    )


def run_credit_model_monitoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Month by month, the model's predictions against the outcomes observed later."""
    once = requests(spark, data_dir).dropDuplicates(["request_id"])
    scored = modeling.score_batch(once, stored_model(spark, data_dir, model_path), keep=("request_id", "submitted_at"))
    return modeling.monthly_outcomes(scored, read_table(spark, data_dir, "request_outcomes"), "request_id", "submitted_at")


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far credit requests have moved from the applicants the model knows."""
    return modeling.feature_drift(applicants(spark, data_dir), requests(spark, data_dir).dropDuplicates(["request_id"]), "submitted_at")


def _feature_values(table: str, month: str) -> str:
    values = ", ".join(f"{{'f': '{c}', 'v': {c}}}" for c in _F)
    return f"SELECT month, u.f, CASE WHEN u.v NOT IN (-7, -8, -9) THEN u.v END AS v FROM (SELECT {month} AS month, UNNEST([{values}]) AS u FROM {table})"


FEATURE_DRIFT_SQL = f"""
WITH r AS ({_feature_values("(SELECT DISTINCT ON (request_id) * FROM score_requests)", "date_trunc('month', submitted_at)::DATE")}),
a AS ({_feature_values("applicants", "NULL")}),
rc AS (SELECT month, f, v, COUNT(*) AS n FROM r GROUP BY ALL),
x AS (SELECT DISTINCT f, v AS x FROM (FROM r SELECT f, v UNION ALL FROM a SELECT f, v) WHERE v IS NOT NULL),
fa AS (SELECT x.f, x, COUNT(*) FILTER (WHERE v <= x) / COUNT(v) AS share FROM x JOIN a USING (f) GROUP BY ALL),
fr AS (SELECT month, x.f, x, SUM(n) FILTER (WHERE v <= x) / SUM(n) FILTER (WHERE v IS NOT NULL) AS share FROM x JOIN rc USING (f) GROUP BY ALL),
d AS (SELECT month, f, MAX(ABS(COALESCE(fr.share, 0) - fa.share)) AS drift FROM fr JOIN fa USING (f, x) GROUP BY ALL)
SELECT month, f, COUNT(*), 100.0 * COUNT(*) FILTER (WHERE v IS NULL) / COUNT(*),
       (SELECT 100.0 * COUNT(*) FILTER (WHERE v IS NULL) / COUNT(*) FROM a WHERE a.f = r.f), ANY_VALUE(drift)
FROM r LEFT JOIN d USING (month, f) GROUP BY ALL
"""


def run_score_reasons(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The features that count against every applicant rated Bad, strongest first.

    Loads the model saved at ``model_path``, or else saves and loads the published one, which batches are scored with.
    """
    if not model_path:
        model_path = work_path(spark, "published_model")
        published_model(spark, data_dir).write().save(model_path)
    once = requests(spark, data_dir).dropDuplicates(["request_id"])
    return modeling.score_reasons(once, PipelineModel.load(model_path), "request_id")


def run_credit_model_retraining(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out_path: str | None = None, settings: Run = modeling.TUNED_BOOSTING
) -> DataFrame:
    """Train again with the outcomes observed since; the new model replaces the stored one only if it predicts better.

    The latest fifth of the requests with an outcome is the test of both. The better model is saved at
    ``out_path`` with its medians and feature order; the stored one wins ties.
    """
    stored = stored_model(spark, data_dir, model_path)
    once = requests(spark, data_dir).dropDuplicates(["request_id"])
    outcomes = modeling.latest_outcomes(read_table(spark, data_dir, "request_outcomes"), "request_id")
    observed = modeling.latest_fifth(once.join(outcomes, "request_id"), "submitted_at").checkpoint()
    added, test = (modeling.with_label(observed.where(F.col("newest") == newest), "outcome") for newest in (False, True))
    # Requests get negative ids, which no applicant has.
    rows = modeling.with_label(applicants(spark, data_dir)).select(F.col("applicant_id").alias("id"), modeling.LABEL, *_F)
    rows = rows.union(added.select(-1 - F.col("request_id"), modeling.LABEL, *_F))
    retrained = modeling.fit_boosted(rows, "id", {"retrained": settings})[0]["retrained"]
    old, new = (modeling.test_auc(model, test).first()["auc"] for model in (stored, retrained))
    better = old is not None and new > old
    (retrained if better else stored).write().overwrite().save(out_path or work_path(spark, "credit_model"))
    n_added, n_test = added.count(), test.count()
    return spark.createDataFrame(
        [("stored", 0, n_test, old, not better), ("retrained", n_added, n_test, new, better)],
        "model string, n_added long, n_test long, auc double, selected boolean",
    )


def run_model_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit, save, reload and score the request batch with both models in one pass."""
    model = published_model(spark, data_dir)
    path = out_path or work_path(spark, "model_roundtrip")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    batch = credit.align_features(requests(spark, data_dir), _F, keep=("request_id",))
    first = model.transform(batch).withColumn("prob_before", modeling.prob_good())
    generated = [c for c in first.columns if c not in batch.columns and c != "prob_before"]
    second = reloaded.transform(first.drop(*generated)).withColumn("prob_after", modeling.prob_good())
    return second.select("request_id", "prob_before", "prob_after")
