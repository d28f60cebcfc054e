"""Streaming jobs over the stored tables: each treats a table's files under ``data_dir`` as the
arriving stream, runs until every file present is processed (``availableNow``), and returns the
maintained result. Each micro-batch takes up to ``files_per_batch`` files, oldest first.
Checkpoints and outputs live under the shared work folder; pass ``work_dir`` to resume an
earlier run from its checkpoint."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.credit_jobs import published_model
from tablelens.session import work_path
from tablelens.sources.tables import read_table, schema_of
from tablelens.streaming import jobs


def table_files(data_dir: str, name: str) -> str:
    """Glob covering a table stored as one Parquet file or as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def run_order_status_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int = 100
) -> DataFrame:
    """Order counts per status maintained while order files arrive."""
    work = work_dir or work_path(spark, "order_status_stream")
    orders = jobs.read_stream(spark, table_files(data_dir, "shop_orders"), schema_of("shop_orders"), max_files_per_trigger=files_per_batch)
    jobs.await_all(jobs.start_order_status(orders, f"{work}/out", f"{work}/checkpoint"))
    return jobs.order_status_result(spark, f"{work}/out")


def run_monthly_sales_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int = 100
) -> DataFrame:
    """Monthly paid orders and revenue maintained while payment files arrive."""
    work = work_dir or work_path(spark, "monthly_sales_stream")
    payments = jobs.read_stream(spark, table_files(data_dir, "payments"), schema_of("payments"), max_files_per_trigger=files_per_batch)
    orders = read_table(spark, data_dir, "shop_orders")
    jobs.await_all(jobs.start_monthly_sales(payments, orders, f"{work}/out", f"{work}/checkpoint"))
    return jobs.monthly_sales_result(spark, f"{work}/out")


def run_score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_path: str | None = None,
    files_per_batch: int = 100,
) -> DataFrame:
    """Score the request stream with a stored model (the published model is trained and stored
    first when no ``model_path`` is given); returns the appended scored rows."""
    work = work_dir or work_path(spark, "score_requests_stream")
    if model_path is None:
        model_path = f"{work}/model"
        published_model(spark, data_dir).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    requests = jobs.read_stream(spark, table_files(data_dir, "score_requests"), schema_of("score_requests"), max_files_per_trigger=files_per_batch)
    jobs.await_all(jobs.start_request_scoring(requests, model, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


# After the whole stream is processed the maintained results equal the batch queries.
ORDER_STATUS_STREAM_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS n_orders
FROM shop_orders GROUP BY order_status ORDER BY n_orders DESC
"""

MONTHLY_SALES_STREAM_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS n_orders,
       CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN payments p ON o.order_id = p.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""
