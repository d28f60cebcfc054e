"""Jobs that store tables or move them through files: import, keyed layout, CSV export and the
marketplace report that writes every business query to its own folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import commerce
from tablelens.operators.order_cleaning import clean_tables
from tablelens.session import work_path
from tablelens.sources.csv import read_csv, write_csv
from tablelens.sources.storage import LAYOUT_KEYS, import_tables, keyed_layout
from tablelens.sources.tables import MARKETPLACE_TABLES, read_table, schema_of, table_path


def run_commerce_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the seven marketplace tables by declared schema and store them as typed tables."""
    frames = {name: spark.read.parquet(table_path(data_dir, name)) for name in MARKETPLACE_TABLES}
    return import_tables(spark, frames, out_dir or work_path(spark, "commerce_import"))


def run_commerce_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the seven marketplace tables for joins, set aside what can't be joined, and count both."""
    frames = {name: read_table(spark, data_dir, name) for name in MARKETPLACE_TABLES}
    return clean_tables(frames, out_dir or work_path(spark, "commerce_cleaning"))


def run_keyed_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_buckets: int | None = None) -> DataFrame:
    """Store the marketplace tables bucketed and sorted by their join keys."""
    frames = {name: read_table(spark, data_dir, name) for name in MARKETPLACE_TABLES}
    return keyed_layout(spark, frames, out_dir or work_path(spark, "keyed_layout"), num_buckets=num_buckets)


def run_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write passengers as CSV with a header and return the files read back by header."""
    path = out_dir or work_path(spark, "csv_export")
    write_csv(read_table(spark, data_dir, "passengers"), path)
    return read_csv(spark, path, schema=schema_of("passengers"), null_tokens=(), multiline=True, table="passengers")


def commerce_queries(t: dict[str, DataFrame], order_id: str | None) -> dict[str, DataFrame]:
    """The fourteen business queries over a dict of marketplace tables."""
    o, i, pay, rev = t["shop_orders"], t["order_lines"], t["payments"], t["reviews"]
    prod, sel, cust = t["products"], t["sellers"], t["shoppers"]
    queries = {
        "orders_by_status": commerce.orders_by_status(o),
        "repeat_customers": commerce.repeat_customers(o),
        "high_value_customers": commerce.high_value_customers(cust, o, pay),
        "premium_items": commerce.premium_items(i, prod),
        "above_average_sellers": commerce.above_average_sellers(i),
        "category_sales_rank": commerce.category_sales_rank(i, prod),
        "delivery_days_by_seller_state": commerce.delivery_days_by_seller_state(o, i, sel),
        "monthly_order_rank": commerce.monthly_order_rank(o, pay),
        "item_price_gaps": commerce.item_price_gaps(i),
        "monthly_sales": commerce.monthly_sales(o, pay),
        "category_review_score": commerce.category_review_score(i, prod, rev),
        "top_products": commerce.top_products(i, prod),
        "delivery_days_by_category": commerce.delivery_days_by_category(o, i, prod),
    }
    if order_id is not None:
        queries["order_detail"] = commerce.order_detail(o, i, prod, sel, order_id)
    return queries


def run_commerce_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_id: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Store the marketplace tables laid out by join key, run the fourteen queries on the
    stored copies and write each result to ``out_dir/results/<query>``.

    Orders, lines, payments and reviews share one bucketing by ``order_id``, so the per-order
    aggregations and the joins between them read co-located buckets instead of shuffling.
    Returns ``query, n_rows`` counted from the written results.
    """
    out = out_dir or work_path(spark, "commerce_report")
    database = "report_" + uuid.uuid4().hex[:12]
    frames = {n: read_table(spark, data_dir, n) for n in MARKETPLACE_TABLES}
    keyed_layout(spark, frames, f"{out}/tables", num_buckets=num_buckets, database=database)
    stored = {n: spark.table(f"`{database}`.`{n}`") for n in MARKETPLACE_TABLES}
    if order_id is None:
        first = commerce.smallest_shared_order_id(stored["shop_orders"], stored["order_lines"]).first()
        order_id = first["order_id"] if first else None
    counts = []
    for name, df in commerce_queries(stored, order_id).items():
        path = f"{out}/results/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("query"), "n_rows"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


COMMERCE_IMPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM {name}" for name in MARKETPLACE_TABLES
)

KEYED_LAYOUT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{key}' AS layout_key, COUNT(*) AS n_rows FROM {name}"
    for name, key in LAYOUT_KEYS.items()
)

CSV_EXPORT_SQL = "SELECT * FROM passengers"
