"""Cleaning of the marketplace tables: copies, rows that nothing can be joined to, and spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that tell copies apart; None stands for all columns.
COPIES = {"order_lines": ["order_id", "order_item_id"], "payments": ["order_id", "payment_sequential"], "reviews": None}

# Keys of each table and the table that must know them.
REFERENCES = {
    "shop_orders": {"customer_id": "shoppers"},
    "order_lines": {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"},
    "payments": {"order_id": "shop_orders"},
    "reviews": {"order_id": "shop_orders"},
}

SPELLED = {"shop_orders": "order_status", "products": "product_category_name"}


def respelled(column: str) -> Column:
    """The text in lower case without spaces at its ends."""
    return F.lower(F.trim(column))


def checked(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row of each set of copies, with ``reason``: the unknown keys, joined by commas, or null."""
    df = tables[name].dropDuplicates(COPIES[name]) if name in COPIES else tables[name]
    reasons = []
    for key, owner in REFERENCES.get(name, {}).items():
        known = tables[owner].select(key).distinct().withColumn(f"__{key}", F.lit(True))
        df = df.join(known, key, "left")
        reasons.append(F.when(F.col(f"__{key}").isNull(), F.lit(f"unknown {key}")))
    reason = F.nullif(F.concat_ws(", ", *reasons), F.lit("")) if reasons else F.lit(None).cast("string")
    return df.select(*tables[name].columns, reason.alias("reason"))


def clean_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table to ``cleaned/<name>`` and its unjoinable rows, with the reason, to ``quarantined/<name>``.

    Keys are looked up in the tables as read, so a quarantined order still vouches for its lines.
    Returns one row of counts per table.
    """
    report = None
    for name, raw in tables.items():
        rows = checked(tables, name)
        changed = F.lit(0)
        if name in SPELLED:
            text = SPELLED[name]
            rows = rows.withColumn("__text", F.col(text)).withColumn(text, respelled(text))
            changed = F.count_if(~F.col("__text").eqNullSafe(F.col(text)))
        stored = f"{out_dir}/checked/{name}"
        rows.write.parquet(stored)
        rows = raw.sparkSession.read.parquet(stored)
        good, bad = rows.where("reason is null"), rows.where("reason is not null")
        good.select(raw.columns).write.parquet(f"{out_dir}/cleaned/{name}")
        bad.select(*(F.col("__text").alias(c) if c == SPELLED.get(name) else c for c in raw.columns), "reason").write.parquet(
            f"{out_dir}/quarantined/{name}"
        )
        counts = (
            raw.agg(F.count(F.lit(1)).alias("n_read"))
            .crossJoin(good.agg(F.count(F.lit(1)).alias("n_written"), changed.cast("bigint").alias("n_respelled")))
            .crossJoin(bad.agg(F.count(F.lit(1)).alias("n_quarantined")))
            .select(
                F.lit(name).alias("table_name"), "n_read", (F.col("n_read") - F.col("n_written") - F.col("n_quarantined")).alias("n_repeated"),
                "n_quarantined", "n_respelled", "n_written",
            )
        )
        report = counts if report is None else report.union(counts)
    return report
