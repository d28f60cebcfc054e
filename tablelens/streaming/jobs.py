"""Structured Streaming versions of the order, revenue and scoring jobs.

Tables arrive as files in a folder; the file source picks them up in modification-time order
and records which files each micro-batch read in the checkpoint, so a stopped job resumes
where it stopped.

Aggregates are kept by Spark's state store and written in complete mode through
``foreachBatch``: each micro-batch writes the whole (small) result table to its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure rewrites the same
folder and nothing is counted twice. Readers take the newest folder. Row-level outputs (scored
requests) use the Parquet file sink, whose commit log makes appends exactly-once.

For very large state (one key per order for the distinct count) use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the session before the first start.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.operators import modeling

EPOCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _epoch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One file, so that a result appears whole or not at all.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{EPOCH_COLUMN}={batch_id}")

    return write


def latest_epoch(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The newest complete result written by a complete-mode job (empty before the first batch)."""
    try:
        epochs = spark.read.parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    newest = epochs.agg(F.max(EPOCH_COLUMN).alias("m")).first()["m"]
    if newest is None:
        return spark.createDataFrame([], schema)
    return epochs.where(F.col(EPOCH_COLUMN) == F.lit(newest)).select(*schema.fieldNames())


def _start_complete(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool, name: str):
    writer = agg.writeStream.outputMode("complete").foreachBatch(_epoch_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name) if name else writer
    return writer.trigger(availableNow=True).start() if available_now else writer.trigger(processingTime="30 seconds").start()


# Order counts per status ----------------------------------------------------------------

STATUS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "order_status", "type": "string", "nullable": True, "metadata": {}},
        {"name": "n_orders", "type": "long", "nullable": False, "metadata": {}},
    ]}
)


def start_order_status(orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Running order counts per status (exactly as stored) over a stream of orders."""
    agg = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    return _start_complete(agg, out_dir, checkpoint, available_now, name)


def order_status_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_epoch(spark, out_dir, STATUS_SCHEMA).orderBy(F.desc("n_orders"))


# Monthly paid orders and revenue ---------------------------------------------------------

MONTHS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "year", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "month", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "n_orders", "type": "long", "nullable": True, "metadata": {}},
        {"name": "revenue", "type": "decimal(22,2)", "nullable": True, "metadata": {}},
    ]}
)


def _paid_months(payments: DataFrame, orders: DataFrame) -> DataFrame:
    months = orders.select(
        "order_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
    )
    return payments.select("order_id", "payment_value").join(months, "order_id")


def start_monthly_sales(
    payments: DataFrame,
    orders: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Paid orders and revenue per month over the payment stream joined to the (static) orders table.

    One query keeps both: every payment adds its value to its month, and the first payment of an
    order (one state row per order, kept across batches) adds one order. So each finished batch
    leaves one consistent table. Late rows update their month; nothing is dropped.
    """
    paid = _paid_months(payments, orders)
    no_value = F.lit(None).cast(payments.schema["payment_value"].dataType)
    firsts = paid.select("order_id", "year", "month").dropDuplicates(["order_id"])
    rows = paid.select("year", "month", F.lit(0).alias("orders"), "payment_value").union(
        firsts.select("year", "month", F.lit(1), no_value)
    )
    months = rows.groupBy("year", "month").agg(
        F.sum("orders").alias("n_orders"), F.sum("payment_value").cast("decimal(22,2)").alias("revenue")
    )
    return _start_complete(months, out_dir, checkpoint, available_now, None)


def monthly_sales_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_epoch(spark, out_dir, MONTHS_SCHEMA).orderBy("year", "month")


# Scoring credit requests -------------------------------------------------------------------


def start_request_scoring(
    requests: DataFrame, model: PipelineModel, out_dir: str, checkpoint: str, available_now: bool = True
):
    """Score each arriving request with a model loaded once; append to a Parquet table.

    The file sink's commit log makes every micro-batch's output appear exactly once, also
    when a batch is replayed after a restart.
    """
    scored = modeling.score_batch(requests, model, keep=("request_id", "submitted_at"))
    out = scored.select("request_id", "submitted_at", "prob_good", "prediction", "class")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.trigger(processingTime="30 seconds").start()


def await_all(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
