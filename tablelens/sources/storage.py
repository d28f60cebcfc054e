"""Storing tables: typed import and layout by join key.

``import_tables`` writes each table unchanged as Parquet under its own name and registers a
view, reporting the rows written (counted from the written files, not from the input plan).

``keyed_layout`` writes tables bucketed and sorted by their join key, with one bucket count
for every table that shares a key. Joins and aggregations on that key between the stored
tables then plan no shuffle: each bucket of one table meets the same bucket of the other.
At scale the bucket count should be set so one bucket holds a few hundred megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.csv import read_csv
from tablelens.sources.tables import MARKETPLACE_TABLES, conform, schema_of

# Join key of each marketplace table.
LAYOUT_KEYS = {
    "shop_orders": "order_id",
    "order_lines": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
    "shoppers": "customer_id",
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def import_tables(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str, declared: bool = True) -> DataFrame:
    """Bind each frame to its declared schema, write it under ``out_dir/<name>`` and register it.

    Fails before writing anything if a table lacks declared columns (naming the table and
    every missing column). Rows are neither dropped, deduplicated nor trimmed. Returns
    ``table_name, n_rows`` counted from the written tables.
    """
    typed = {name: (conform(df, name) if declared else df) for name, df in frames.items()}
    counts = []
    for name, df in typed.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    return _union_all(counts)


def import_csv_tables(
    spark: SparkSession, paths: dict[str, str], out_dir: str, null_tokens: tuple[str, ...] = ("NA",)
) -> DataFrame:
    """Load CSV exports (header row, any column order) into typed tables under ``out_dir``.

    Each file set is bound by header name to its table's declared schema (failing on missing
    columns), values are cast by name, and the tables are written and registered as in
    :func:`import_tables`. Review messages may span lines, so each reviews file
    is read in one task; the other files are split.
    """
    frames = {
        name: read_csv(spark, path, schema=schema_of(name), null_tokens=null_tokens, multiline=name == "reviews", table=name)
        for name, path in paths.items()
    }
    return import_tables(spark, frames, out_dir)


def keyed_layout(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    out_dir: str,
    num_buckets: int | None = None,
    database: str = "keyed",
    keys: dict[str, str] = LAYOUT_KEYS,
) -> DataFrame:
    """Write each table bucketed and sorted by its key as ``<database>.<name>`` stored under ``out_dir``.

    Returns ``table_name, layout_key, n_rows`` counted from the stored tables.
    """
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, df in frames.items():
        key = keys[name]
        table = f"`{database}`.`{name}`"
        (
            df.repartition(n, key)  # each task then holds whole buckets: one file for each
            .write.mode("overwrite")
            .bucketBy(n, key)
            .sortBy(key)
            .option("path", f"{out_dir}/{name}")
            .saveAsTable(f"{database}.{name}")
        )
        counts.append(
            spark.table(table)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("layout_key"), "n_rows")
        )
    return _union_all(counts)


__all__ = ["LAYOUT_KEYS", "MARKETPLACE_TABLES", "import_csv_tables", "import_tables", "keyed_layout"]
