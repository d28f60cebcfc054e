"""Customers, sellers and baskets: segments, cohorts, scorecards and products bought together.

Copies of order lines and payments count once: rows equal in order and item (or payment) number
are copies of each other, and so are reviews equal in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import days_between, month_start
from tablelens.functions.ranking import rank_desc_within

MONEY = "decimal(22,2)"


def lines_once(items: DataFrame) -> DataFrame:
    return items.dropDuplicates(["order_id", "order_item_id"])


def paid_per_order(payments: DataFrame) -> DataFrame:
    """``order_id`` and ``paid``, the exact sum of its payments, copies counted once."""
    once = payments.select("order_id", "payment_sequential", "payment_value").dropDuplicates(["order_id", "payment_sequential"])
    return once.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY).alias("paid"))


def _zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0).cast(MONEY))


def customer_rfm(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and spending of every person with an order, each scored from 1 to 5.

    A score is 1 + floor(5 * share of persons who are strictly worse), so equal values share it.
    Days and order counts have few distinct values and are ranked as small tables; amounts are
    ranked in ranges, each in its own task.
    """
    latest = orders.agg(F.max("order_purchase_timestamp").alias("latest"))
    persons = (
        orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .join(paid_per_order(payments), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
        .crossJoin(F.broadcast(latest))
        .select("customer_unique_id", days_between("latest", "last").cast("int").alias("recency_days"), "frequency", "monetary")
    )
    ranked = rank_desc_within(
        persons.withColumn("__all", F.lit(0)).withColumn("__owed", -F.col("monetary")), "__all", "__owed", name="__m"
    )

    def score(worse: Column, n: Column) -> Column:
        return (1 + F.floor(5 * worse / n)).cast("int")

    def scores(value: str, worst_first: Column, name: str) -> DataFrame:
        before = Window.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)
        worse = F.coalesce(F.sum("__n").over(before), F.lit(0))
        sizes = ranked.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
        return sizes.select(value, score(worse, F.sum("__n").over(Window.partitionBy())).alias(name))

    total = ranked.agg(F.count(F.lit(1)).alias("__total"))
    return (
        ranked.join(scores("recency_days", F.desc("recency_days"), "r_score"), "recency_days")
        .join(scores("frequency", F.asc("frequency"), "f_score"), "frequency")
        .crossJoin(F.broadcast(total))
        .select(
            "customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
            score(F.col("__m") - 1, F.col("__total")).alias("m_score"),
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """For every month of first purchase, the persons who order again in each later month.

    Months up to the latest order appear even when nobody of the cohort ordered.
    """
    months = (
        orders.select("customer_id", month_start("order_purchase_timestamp").alias("month"))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    )
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active"))
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    )
    last = active.agg(F.max("month").alias("last"))
    cells = (
        active.where("month_offset = 0").select("cohort_month", F.col("n_active").alias("cohort_size")).crossJoin(F.broadcast(last))
        .select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("month_offset"))
    )
    n = F.coalesce("n_active", F.lit(0))
    return cells.join(active.drop("month"), ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "cohort_size", n.alias("n_active"), (100.0 * n / F.col("cohort_size")).alias("retention_pct")
    )


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, delivery and review figures of every seller, also of those without lines.

    Lines are summed per seller and order first, so each order counts once in delivery and reviews.
    """
    per_order = lines_once(items).groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"))
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )
    scores = reviews.distinct().groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("reviews"))
    figures = (
        per_order.join(delivered, "order_id", "left").join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("lines").alias("n_lines"),
            F.sum("price").cast(MONEY).alias("revenue"),
            F.avg("days").alias("mean_delivery_days"),
            F.try_divide(100.0 * F.count_if("late"), F.count("days")).alias("late_pct"),
            F.try_divide(F.sum("score").cast("double"), F.sum("reviews")).alias("mean_review_score"),
        )
    )
    return sellers.select("seller_id").join(figures, "seller_id", "left").select(
        "seller_id",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        _zero("revenue").alias("revenue"),
        "mean_delivery_days", "late_pct", "mean_review_score",
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Order ids whose payments differ from the price and freight of their lines, or that no order has."""
    due = lines_once(items).groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("due"))
    known = orders.select("order_id", F.lit(True).alias("known")).distinct()
    return (
        due.join(paid_per_order(payments), "order_id", "full").join(known, "order_id", "left")
        .select("order_id", F.coalesce("known", F.lit(False)).alias("known_order"), _zero("due").alias("lines_total"), _zero("paid").alias("paid_total"))
        .withColumn("difference", (F.col("paid_total") - F.col("lines_total")).cast(MONEY))
        .where("difference != 0 or not known_order")
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with confidence in both directions and lift."""
    baskets = items.select("order_id", "product_id").distinct()
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.toDF("order_id", "product_a").join(baskets.toDF("order_id", "product_b"), "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    n, a, b = (F.col(c).cast("double") for c in ("n_orders", "n_a", "n_b"))
    return (
        pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b").crossJoin(F.broadcast(total))
        .select(
            "product_a", "product_b", "n_orders",
            (n / a).alias("confidence_ab"), (n / b).alias("confidence_ba"), (n * F.col("baskets") / (a * b)).alias("lift"),
        )
    )
