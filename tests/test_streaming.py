"""Streaming jobs: results equal the batch queries, and stopping and restarting loses or repeats nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tablelens.operators import commerce
from tablelens.plans import credit_jobs, stream_jobs
from tablelens.sources.tables import read_table, schema_of
from tablelens.streaming import jobs
from tests.conftest import normalise


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in separate staging folders, returning their paths."""
    staged = []
    for i in range(parts):
        path = f"{folder}/stage-{i}"
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        staged.append(next(f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet")))
    return staged


def _arrive(files, inbox, start, stop):
    os.makedirs(inbox, exist_ok=True)
    for i in range(start, stop):
        shutil.copy(files[i], f"{inbox}/part-{i:03d}.parquet")


def _drop_last_commit(checkpoint):
    """Pretend the job died after writing its last batch but before committing it."""
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_monthly_sales_stream_survives_restarts(spark, sf001, tmp_dir):
    payments = read_table(spark, sf001, "payments")
    orders = read_table(spark, sf001, "shop_orders")
    files = _split_into_files(spark, payments, f"{tmp_dir}/staged", 4)
    inbox, out, ck = f"{tmp_dir}/inbox", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def run():
        stream = jobs.read_stream(spark, inbox, schema_of("payments"), max_files_per_trigger=1)
        jobs.await_all(jobs.start_monthly_sales(stream, orders, out, ck))

    _arrive(files, inbox, 0, 2)
    run()
    _drop_last_commit(ck)
    _arrive(files, inbox, 2, 4)
    run()
    got = jobs.monthly_sales_result(spark, out)
    assert normalise(got.collect()) == normalise(commerce.monthly_sales(orders, payments).collect())


def test_order_status_stream_survives_restarts(spark, sf001, tmp_dir):
    orders = read_table(spark, sf001, "shop_orders")
    files = _split_into_files(spark, orders, f"{tmp_dir}/staged", 3)
    inbox, out, ck = f"{tmp_dir}/inbox", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def run():
        stream = jobs.read_stream(spark, inbox, schema_of("shop_orders"), max_files_per_trigger=1)
        jobs.await_all(jobs.start_order_status(stream, out, ck))

    _arrive(files, inbox, 0, 1)
    run()
    _arrive(files, inbox, 1, 3)
    run()
    _drop_last_commit(ck)
    run()
    got = jobs.order_status_result(spark, out)
    assert normalise(got.collect()) == normalise(commerce.orders_by_status(orders).collect())


def test_request_scoring_stream_writes_each_row_once(spark, sf001, tmp_dir):
    requests = read_table(spark, sf001, "score_requests")
    model = credit_jobs.published_model(spark, sf001)
    files = _split_into_files(spark, requests, f"{tmp_dir}/staged", 3)
    inbox, out, ck = f"{tmp_dir}/inbox", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def run():
        stream = jobs.read_stream(spark, inbox, schema_of("score_requests"), max_files_per_trigger=1)
        jobs.await_all(jobs.start_request_scoring(stream, model, out, ck))

    _arrive(files, inbox, 0, 2)
    run()
    _drop_last_commit(ck)
    _arrive(files, inbox, 2, 3)
    run()
    streamed = spark.read.parquet(out).select("request_id", "prob_good", "prediction", "class")
    batch = credit_jobs.run_score_batch(spark, sf001).select("request_id", "prob_good", "prediction", "class")
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_stream_jobs_over_stored_tables(spark, sf0001):
    got = stream_jobs.run_order_status_stream(spark, sf0001)
    assert normalise(got.collect()) == normalise(commerce.orders_by_status(read_table(spark, sf0001, "shop_orders")).collect())
