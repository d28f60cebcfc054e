"""Customer and basket jobs against plain SQL; table cleaning, form, file and monthly scoring."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from tablelens.operators.cleaning import fill_median
from tablelens.operators.boosting import Run
from tablelens.operators.modeling import fit_boosted, monthly_outcomes, score_batch
from tablelens.plans import credit_jobs, customer_jobs, io_jobs, passenger_jobs
from tablelens.sources.csv import write_csv
from tablelens.sources.tables import CREDIT_FEATURES, MissingColumnsError, read_table
from tests.conftest import normalise

JOBS = ["customer_rfm", "cohort_retention", "seller_scorecard", "payment_reconciliation", "bought_together"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(customer_jobs, f"run_{name}")(spark, sf001)
    assert normalise(got.collect()) == duck.rows(getattr(customer_jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    got = getattr(customer_jobs, f"run_{name}")(spark, odd_dir)
    assert normalise(got.collect()) == duck_odd.rows(getattr(customer_jobs, f"{name.upper()}_SQL"))


def test_cleaning_keeps_copies_once_and_sets_unknown_rows_aside(spark, odd_dir, duck_odd, tmp_dir):
    report = {r.table_name: r for r in io_jobs.run_commerce_cleaning(spark, odd_dir, tmp_dir).collect()}
    assert len(report) == 7
    for r in report.values():
        assert r.n_read == r.n_repeated + r.n_quarantined + r.n_written
    want = duck_odd.rows("""
        WITH l AS (SELECT order_id, order_item_id, MIN(product_id) AS product_id, MIN(seller_id) AS seller_id FROM order_lines GROUP BY ALL)
        SELECT COUNT(*), COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
          OR product_id NOT IN (SELECT product_id FROM products) OR seller_id NOT IN (SELECT seller_id FROM sellers)) FROM l""")
    lines = report["order_lines"]
    assert [(lines.n_written + lines.n_quarantined, lines.n_quarantined)] == want
    spelled = [r[0] for r in spark.read.parquet(f"{tmp_dir}/cleaned/shop_orders").select("order_status").distinct().collect()]
    assert spelled and all(s == s.strip(" ").lower() for s in spelled)


def test_cleaning_check_fills_nan_like_null(spark, odd_dir):
    rows = {r["column"]: r for r in passenger_jobs.run_cleaning_check(spark, odd_dir).collect()}
    assert len(rows) == 12
    assert rows["Cabin"].missing_after == rows["Embarked"].missing_after == rows["Age"].missing_after == 0
    assert rows["Age"].rows_before - rows["Age"].rows_after == rows["Embarked"].missing_before
    ages = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "Age double")
    assert sorted(r.Age for r in fill_median(ages, ["Age"]).collect()) == [1.0, 2.0, 2.0, 3.0]


def test_monthly_outcomes(spark):
    """Requests and outcomes made up for this test."""
    day = dt.datetime(2024, 3, 5)
    scored = spark.createDataFrame(
        [(1, day, 0.9), (2, day, 0.4), (3, day, 0.4), (4, day, 0.1), (5, day, 0.7), (6, dt.datetime(2024, 4, 1), 0.5)],
        "request_id long, submitted_at timestamp_ntz, prob_good double",
    )
    outcomes = spark.createDataFrame(
        [(1, day, "Bad"), (1, day + dt.timedelta(1), "Good"), (2, day, "Good"), (3, day, "Bad"), (4, day, "good"), (9, day, "Good")],
        "request_id long, observed_at timestamp_ntz, outcome string",
    )
    march, april = sorted(monthly_outcomes(scored, outcomes, "request_id", "submitted_at").collect())
    assert march[:5] == (dt.date(2024, 3, 1), 5, 4, 2, 50.0)
    assert march.mean_prob_good == pytest.approx(0.45) and march.auc == pytest.approx(3.5 / 4)
    assert april[1:] == (1, 0, 0, None, None, None)


def test_forms_and_files_are_scored(spark, sf0001, tmp_dir):
    train, _ = credit_jobs.labelled_split(spark, sf0001)
    fit_boosted(train, "applicant_id", {"small": Run(rounds=3)})[0]["small"].write().save(f"{tmp_dir}/model")
    forms = credit_jobs.run_form_scoring(spark, sf0001, f"{tmp_dir}/model").collect()
    assert {r.accepted for r in forms} == {True, False}
    for r in forms:
        assert r.accepted == (r.refused_fields is None) == (r.prob_good is not None)
    batch = read_table(spark, sf0001, "score_requests")
    write_csv(batch.select("channel", *reversed(CREDIT_FEATURES)), f"{tmp_dir}/upload")
    scored = credit_jobs.run_csv_scoring(spark, sf0001, f"{tmp_dir}/upload", f"{tmp_dir}/model", f"{tmp_dir}/out")
    direct = score_batch(batch, PipelineModel.load(f"{tmp_dir}/model"))
    assert normalise(scored.collect()) == normalise(direct.collect())
    write_csv(batch.select(*CREDIT_FEATURES[2:]), f"{tmp_dir}/short")
    with pytest.raises(MissingColumnsError, match=f"{CREDIT_FEATURES[0]}, {CREDIT_FEATURES[1]}"):
        credit_jobs.run_csv_scoring(spark, sf0001, f"{tmp_dir}/short", f"{tmp_dir}/model")
