"""Marketplace analyses over orders, order lines, payments, reviews, products, sellers and shoppers.

Design notes that hold for every operator here:

* Joins are inner equi-joins and keep fan-out: a repeated line or payment row counts again.
* Where an aggregate can be taken before a join without changing the answer, it is, so the
  shuffle moves one row per key instead of one per fact row (``monthly_sales``,
  ``monthly_order_rank``, ``category_review_score``, ``top_products``).
* No broadcast hints on tables that grow with the data (products, sellers, shoppers): AQE
  measures each side at run time and broadcasts only what fits under its threshold, and
  splits skewed partitions (one seller may hold a large share of all lines).
* Only one-row aggregates are broadcast explicitly; their size is fixed.
* Money stays decimal, so sums are exact and thresholds and ranks do not depend on the
  order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import days_between, month_start, truncated_mean
from tablelens.functions.ranking import rank_desc_within
from tablelens.session import checkpoint_root


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per status exactly as stored (case and spaces matter), largest first."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy(F.desc("n_orders"))
    )


def repeat_customers(orders: DataFrame, more_than: int = 2, key: str = "customer_id") -> DataFrame:
    """Customer keys with strictly more than ``more_than`` orders (non-null order ids), largest first."""
    return (
        orders.groupBy(key)
        .agg(F.count("order_id").alias("n_orders"))
        .where(F.col("n_orders") > more_than)
        .orderBy(F.desc("n_orders"))
    )


def smallest_shared_order_id(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row, one column ``order_id``: the smallest order id present in both tables."""
    line_orders = items.select("order_id").distinct()
    return orders.select("order_id").join(line_orders, "order_id", "left_semi").agg(F.min("order_id").alias("order_id"))


def order_detail(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, order_id: str) -> DataFrame:
    """Lines of one order with product category, price, freight and seller city.

    The equality filter is applied to both orders and lines, so it is pushed into both
    Parquet scans; the filtered lines are tiny and AQE broadcasts them into the joins.
    """
    o = orders.where(F.col("order_id") == F.lit(order_id)).select("order_id")
    i = items.where(F.col("order_id") == F.lit(order_id)).select("order_id", "product_id", "seller_id", "price", "freight_value")
    return (
        o.join(i, "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .join(sellers.select("seller_id", "seller_city"), "seller_id")
        .select("order_id", "product_category_name", "price", "freight_value", "seller_city")
    )


def high_value_customers(customers: DataFrame, orders: DataFrame, payments: DataFrame, more_than: float = 5000) -> DataFrame:
    """Persons (``customer_unique_id``) whose summed payments strictly exceed ``more_than``.

    Payments are summed per order first (one shuffle row per order), then joined to the
    order's customer and the customer's person.
    """
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    return (
        per_order.join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("paid").cast("decimal(22,2)").alias("total_spent"))
        .where(F.col("total_spent") > F.lit(more_than).cast("decimal(22,2)"))
        .orderBy(F.desc("total_spent"))
    )


def premium_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines priced strictly above the mean line price of their category.

    Lines are summed per product before any join, and the products' sums per category; each
    product then carries its category's total and count, and lines meet it by product. So lines
    are never shuffled by category, however large one is. Comparing ``price * n > total`` avoids
    a rounded mean. Lines without a category are left out.
    """
    known = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    per_product = items.groupBy("product_id").agg(F.sum("price").alias("paid"), F.count(F.lit(1)).alias("lines"))
    totals = (
        per_product.join(known, "product_id").groupBy("product_category_name")
        .agg(F.sum("paid").alias("total"), F.sum("lines").alias("n"))
    )
    priced = known.join(totals, "product_category_name")
    return items.select("product_id", "price").join(priced, "product_id").where(
        F.col("price") * F.col("n") > F.col("total")
    ).select("product_category_name", "price")


def above_average_sellers(items: DataFrame) -> DataFrame:
    """Sellers whose summed line price beats the mean of all sellers' sums.

    The benchmark is a one-row aggregate (sum and count of seller totals), broadcast into the
    comparison; ``revenue * n > total`` keeps the comparison exact.
    """
    revenue = items.groupBy("seller_id").agg(F.sum("price").cast("decimal(22,2)").alias("revenue"))
    bench = revenue.agg(F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("_n"))
    return (
        revenue.crossJoin(F.broadcast(bench))
        .where(F.col("revenue") * F.col("_n") > F.col("_total"))
        .select("seller_id", "revenue")
    )


def category_sales_rank(items: DataFrame, products: DataFrame) -> DataFrame:
    """Categories ranked by number of joined lines; ties share a rank, the null category included.

    Lines are counted per product before the join with products, so the join sees one row
    per product. The ranking splits the categories into count ranges ranked in parallel, so
    no single task has to sort every category.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("_n").cast("bigint").alias("n_sales"))
    )
    ranked = rank_desc_within(counts.withColumn("__all", F.lit(0)), "__all", "n_sales", name="rank")
    return ranked.select("product_category_name", "n_sales", "rank")


def delivered_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines of orders with a delivery date (any status), with calendar delivery days.

    Lines of unknown orders and orders without lines give no row; repeated lines are kept.
    """
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return delivered.join(
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price"), "order_id"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    )


def _mean_days(lines: DataFrame, by: str, owners: DataFrame, key: str) -> DataFrame:
    """Mean delivery days per ``key`` of ``owners``; lines are summed per ``by`` before they meet them."""
    sums = lines.groupBy(by).agg(F.sum("delivery_days").alias("_sum"), F.count("delivery_days").alias("_n"))
    return (
        sums.join(owners.select(by, key), by)
        .groupBy(key)
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .select(
            key,
            truncated_mean("_sum", "_n").cast("bigint").alias("avg_days"),
            F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("avg_days_exact"),
        )
        .orderBy("avg_days")
    )


def delivery_days_by_seller_state(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Mean delivery days per seller state, each delivered line one observation, fastest first."""
    return _mean_days(delivered_lines(orders, items), "seller_id", sellers, "seller_state")


def delivery_days_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean delivery days per product category, each delivered line one observation, fastest first."""
    return _mean_days(delivered_lines(orders, items), "product_id", products, "product_category_name")


def order_amounts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with payments: purchase month and the exact sum of its payment rows."""
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(22,2)").alias("amount"))
    return orders.select("order_id", month_start("order_purchase_timestamp").alias("month")).join(per_order, "order_id")


def monthly_order_rank(orders: DataFrame, payments: DataFrame, top_n: int | None = None) -> DataFrame:
    """Every paid order ranked within its purchase month by total payment; ties share a rank.

    The full ranking splits each month into amount ranges ranked in parallel
    (:func:`tablelens.functions.ranking.rank_desc_within`), so a busy month is not sorted in
    one task. With ``top_n`` only ranks up to ``top_n`` are kept (ties kept too); there the
    filter on a plain rank window lets Spark keep each partition's top rows before the shuffle.
    """
    amounts = order_amounts(orders, payments)
    if top_n is None:
        ranked = rank_desc_within(amounts, "month", "amount", name="rank")
    else:
        ranked = amounts.withColumn(
            "rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("amount"))).cast("int")
        ).where(F.col("rank") <= top_n)
    return ranked.select("month", "order_id", "amount", "rank")


def item_price_gaps(items: DataFrame, order_by: str = "price") -> DataFrame:
    """Each line's price gap to the previous line of its order.

    Lines are ordered by ``order_by`` (price by default), ties broken by price, ``order_item_id``
    and ``product_id``; the first line of an order has no previous price.

    All lines are cut into ranges of order and sort key, stored once, and each range is ordered
    in its own task, so an order of any size spreads over several. The first line of a range takes
    its previous price from the last line of the range before, if that is of the same order.
    """
    checkpoint_root(items.sparkSession)
    key = [order_by, *(c for c in ("price", "order_item_id", "product_id") if c != order_by)]
    ranges = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        items.select("order_id", "order_item_id", "product_id", "price")
        .repartitionByRange(ranges, "order_id", *key)
        .withColumn("__range", F.spark_partition_id())
        .checkpoint()
    )
    ends = lines.groupBy("__range").agg(F.max(F.struct("order_id", *key)).alias("__end"))
    carried = ends.select("__range", F.lag("__end").over(Window.orderBy("__range")).alias("__before"))  # one row per range
    inside = Window.partitionBy("__range", "order_id").orderBy(*key)
    first = (F.row_number().over(inside) == 1) & F.col("order_id").eqNullSafe(F.col("__before.order_id"))
    prev = F.when(first, F.col("__before.price")).otherwise(F.lag("price").over(inside))
    return (
        lines.join(F.broadcast(carried), "__range")
        .select("order_id", "product_id", "price", prev.alias("prev_price"))
        .withColumn("gap", (F.col("price") - F.col("prev_price")).cast("decimal(13,2)"))
    )


def monthly_sales(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct paid orders and exact revenue per purchase month, in time order.

    Each order belongs to exactly one month, so payments are first summed per order; the
    distinct count is then a plain count of order rows and needs no distinct aggregation.
    """
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    return (
        orders.select(
            "order_id",
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
        )
        .join(per_order, "order_id")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("_paid").cast("decimal(22,2)").alias("revenue"))
        .orderBy("year", "month")
    )


def monthly_sales_approx(orders: DataFrame, payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly exact revenue with an approximate (HyperLogLog++) count of distinct paid orders.

    Skips the per-order aggregation of :func:`monthly_sales`: payments are joined to their
    order's month and aggregated straight to months, with a sketch per month instead of
    per-order state.
    """
    return (
        payments.select("order_id", "payment_value")
        .join(
            orders.select(
                "order_id",
                F.year("order_purchase_timestamp").alias("year"),
                F.month("order_purchase_timestamp").alias("month"),
            ),
            "order_id",
        )
        .groupBy("year", "month")
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("n_orders_approx"),
            F.sum("payment_value").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("year", "month")
    )


def category_review_score(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per category over (line, review) pairs of the same order, best first.

    The many-to-many pairing is never materialised: reviews are summed per order, lines take
    their order's sums, and these are summed per product before products give the category.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_n")
    )
    per_product = (
        items.select("order_id", "product_id").join(per_order, "order_id")
        .groupBy("product_id").agg(F.sum("_score_sum").alias("_score_sum"), F.sum("_score_n").alias("_score_n"))
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("_score_sum").alias("_sum"), F.sum("_score_n").alias("_n"))
        .select(
            "product_category_name",
            truncated_mean("_sum", "_n").cast("bigint").alias("avg_score"),
            F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("avg_score_exact"),
        )
        .orderBy(F.desc("avg_score"))
    )


def top_products(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most joined lines, ties broken by smaller product id.

    ``orderBy`` directly followed by ``limit`` plans a per-partition top-k, not a full sort.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_sales"))
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .select("product_id", "product_category_name", "n_sales")
        .orderBy(F.desc("n_sales"), F.asc("product_id"))
        .limit(k)
    )


def describe_numeric_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Count, exact mean, min and max, and approximate quartiles of numeric columns in one pass.

    Quartiles come from ``percentile_approx``: their rank error is at most
    ``count / accuracy``, and the sketch's memory does not grow with the data.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.try_divide(F.sum(c).cast("double"), F.count(c)).alias(f"{c}__mean"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those delivered after their estimated date
    (calendar days), and the late share in percent. Any status counts when a delivery date exists."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (
        delivered.groupBy(
            F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
        )
        .agg(F.count(F.lit(1)).alias("n_delivered"), F.count_if(late).alias("n_late"))
        .withColumn("pct_late", F.col("n_late") * 100.0 / F.col("n_delivered"))
        .orderBy("year", "month")
    )


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payment rows, paid value and the type's share of
    the month's paid value. The share's window runs over the aggregated rows only."""
    months = orders.select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
    )
    per_type = (
        payments.select("order_id", "payment_type", "payment_value")
        .join(months, "order_id")
        .groupBy("year", "month", "payment_type")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").cast("decimal(22,2)").alias("value"))
    )
    month_total = F.sum("value").over(Window.partitionBy("year", "month"))
    return per_type.withColumn(
        "pct_value", F.try_divide(F.col("value").cast("double") * 100.0, month_total.cast("double"))
    ).orderBy("year", "month", "payment_type")
