"""Drift of features, reasons for bad ratings and retraining with observed outcomes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablelens.operators import modeling
from tablelens.operators.boosting import Run
from tablelens.plans import credit_jobs
from tablelens.sources.tables import CREDIT_FEATURES
from tests.conftest import normalise


@pytest.fixture(scope="module")
def small_model(spark, sf0001, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models") / "small")
    train, _ = credit_jobs.labelled_split(spark, sf0001)
    modeling.fit_boosted(train, "applicant_id", {"small": Run(rounds=5)})[0]["small"].write().save(path)
    return path


def test_drift_matches_sql(spark, sf0001, odd_dir, duck_odd):
    got = credit_jobs.run_feature_drift(spark, odd_dir).collect()
    assert normalise(got) == duck_odd.rows(credit_jobs.FEATURE_DRIFT_SQL)
    assert len(credit_jobs.run_feature_drift(spark, sf0001).collect()) % len(CREDIT_FEATURES) == 0


def test_drift_of_plain_cases(spark):
    """Values made up for this test: equal, apart, shifted by half, and missing."""
    old = spark.createDataFrame([(1, 1, 1, 1), (2, 2, 2, 2)], "a int, b int, c int, d int")
    day = dt.datetime(2024, 5, 6)
    new = spark.createDataFrame([(day, 1, 7, 2, -7), (day, 2, 8, 3, None)], "at timestamp_ntz, a int, b int, c int, d int")
    got = {r.feature: r for r in modeling.feature_drift(old, new, "at", ["a", "b", "c", "d"]).collect()}
    assert [got[f].drift for f in "abcd"] == [0.0, 1.0, 0.5, None]
    assert (got["d"].month, got["d"].n_requests, got["d"].missing_pct, got["d"].applicants_missing_pct) == (dt.date(2024, 5, 1), 2, 100.0, 0.0)
    alone = modeling.feature_drift(old.limit(0), new, "at", ["a"]).first()
    assert (alone.missing_pct, alone.applicants_missing_pct, alone.drift) == (0.0, None, None)


def test_reasons(spark, sf0001, small_model):
    once = credit_jobs.requests(spark, sf0001).dropDuplicates(["request_id"])
    raw = {r.request_id: r for r in once.collect()}
    rows = credit_jobs.run_score_reasons(spark, sf0001, small_model).collect()
    assert {r.request_id for r in rows} == set(raw) and len(rows) == len(raw)
    assert {bool(r.reasons) for r in rows if r["class"] == "Bad"} >= {True}
    for r in rows:
        assert len(r.reasons) == len(r.gains) and (r["class"] == "Bad" or not r.reasons)
        assert r.gains == sorted(r.gains, reverse=True) and all(g > 0 for g in r.gains)
        assert all(raw[r.request_id][f] not in (None, -7, -8, -9) for f in r.reasons)
    bad = max(rows, key=lambda r: len(r.reasons))
    model = PipelineModel.load(small_model)
    one = once.where(F.col("request_id") == bad.request_id)
    assert modeling.score_reasons(one, model, "request_id").collect() == [bad]
    for feature, gain in zip(bad.reasons, bad.gains):
        without = modeling.score_batch(one.withColumn(feature, F.lit(None).cast("int")), model).first()
        assert without.prob_good - bad.prob_good == pytest.approx(gain)


def test_latest_fifth(spark):
    """Times made up for this test, ten of them, the last two equal."""
    times = [dt.datetime(2024, 1, d) for d in (1, 2, 2, 4, 5, 6, 7, 8, 9, 9)]
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz")
    assert sorted(r["at"].day for r in modeling.latest_fifth(rows, "at").where("newest").collect()) == [9, 9]
    assert modeling.latest_fifth(rows.limit(0), "at").count() == 0


def test_retraining(spark, sf0001, small_model, tmp_dir):
    rows = credit_jobs.run_credit_model_retraining(spark, sf0001, small_model, f"{tmp_dir}/better", Run(rounds=5)).collect()
    assert [r.model for r in rows] == ["stored", "retrained"] and [r.selected for r in rows].count(True) == 1
    stored, retrained = rows
    assert stored.n_added == 0 < retrained.n_added and stored.n_test == retrained.n_test > 0
    assert retrained.n_test <= 0.2 * (retrained.n_added + retrained.n_test)
    assert retrained.selected == (stored.auc is not None and retrained.auc > stored.auc)
    assert PipelineModel.load(f"{tmp_dir}/better").stages
