"""Marketplace queries: agreement with plain SQL on the stored tables, and small hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablelens.operators import commerce


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz",
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2)")


def test_delivery_days_count_midnights_and_truncate(spark):
    ts = dt.datetime
    orders = _orders(
        spark,
        [
            ("o1", "c1", "delivered", ts(2023, 1, 1, 23, 59), ts(2023, 1, 2, 0, 1)),
            ("o2", "c1", "shipped", ts(2023, 1, 10), ts(2023, 1, 6)),
            ("o3", "c2", "delivered", ts(2023, 1, 10), ts(2023, 1, 7)),
            ("o4", "c2", "delivered", ts(2023, 1, 10), None),
        ],
    )
    lines = _lines(
        spark,
        [("o1", 1, "p1", "s1", Decimal("1")), ("o2", 1, "p1", "s2", Decimal("1")), ("o3", 1, "p1", "s2", Decimal("1")), ("o4", 1, "p1", "s2", Decimal("1"))],
    )
    sellers = spark.createDataFrame([("s1", "AA"), ("s2", "BB")], "seller_id string, seller_state string")
    got = {r["seller_state"]: (r["avg_days"], r["avg_days_exact"]) for r in commerce.delivery_days_by_seller_state(orders, lines, sellers).collect()}
    assert got["AA"] == (1, 1.0)
    assert got["BB"] == (-3, -3.5)


def test_delivery_mean_counts_an_order_once_per_line(spark):
    ts = dt.datetime
    orders = _orders(spark, [("a", "c", "delivered", ts(2023, 1, 1), ts(2023, 1, 11)), ("b", "c", "delivered", ts(2023, 1, 1), ts(2023, 1, 2))])
    lines = _lines(spark, [("a", 1, "p", "s", Decimal("1")), ("a", 2, "p", "s", Decimal("1")), ("b", 1, "p", "s", Decimal("1"))])
    sellers = spark.createDataFrame([("s", "ST")], "seller_id string, seller_state string")
    row = commerce.delivery_days_by_seller_state(orders, lines, sellers).first()
    assert row["avg_days"] == 7


def test_premium_items_skip_null_category(spark):
    lines = _lines(
        spark,
        [("o", 1, "pa", "s", Decimal("1")), ("o", 2, "pb", "s", Decimal("3")), ("o", 3, "pn", "s", Decimal("1")), ("o", 4, "pm", "s", Decimal("3"))],
    )
    products = spark.createDataFrame([("pa", "a"), ("pb", "a"), ("pn", None), ("pm", None)], "product_id string, product_category_name string")
    got = [(r[0], float(r[1])) for r in commerce.premium_items(lines, products).collect()]
    assert got == [("a", 3.0)]


def test_rank_shares_ties_and_skips(spark):
    rows = [("o", i, f"p{c}", "s", Decimal("1")) for i, c in enumerate("aaaaabbbbbccc")]
    lines = _lines(spark, rows)
    products = spark.createDataFrame([("pa", "x"), ("pb", "y"), ("pc", None)], "product_id string, product_category_name string")
    got = sorted((r["n_sales"], r["rank"]) for r in commerce.category_sales_rank(lines, products).collect())
    assert got == [(3, 3), (5, 1), (5, 1)]


def test_top_products_break_ties_by_id(spark):
    rows = [("o", i, p, "s", Decimal("1")) for i, p in enumerate(["p3", "p3", "p1", "p1", "p2", "p2", "p4"])]
    lines = _lines(spark, rows)
    products = spark.createDataFrame([(p, "c") for p in ["p1", "p2", "p3", "p4"]], "product_id string, product_category_name string")
    got = [r["product_id"] for r in commerce.top_products(lines, products, k=2).collect()]
    assert got == ["p1", "p2"]


def test_price_gaps_first_line_has_no_previous(spark):
    lines = _lines(spark, [("o", 2, "b", "s", Decimal("5.00")), ("o", 1, "a", "s", Decimal("5.00")), ("o", 3, "c", "s", Decimal("7.50")), ("p", 1, "a", "s", Decimal("2"))])
    got = {(r["product_id"], r["order_id"]): (r["prev_price"], r["gap"]) for r in commerce.item_price_gaps(lines).collect()}
    assert got[("a", "o")] == (None, None)
    assert got[("b", "o")] == (Decimal("5.00"), Decimal("0.00"))
    assert got[("c", "o")] == (Decimal("5.00"), Decimal("2.50"))
    assert got[("a", "p")] == (None, None)


def test_review_pairs_multiply(spark):
    lines = _lines(spark, [("o", 1, "p", "s", Decimal("1")), ("o", 2, "p", "s", Decimal("1")), ("q", 1, "p", "s", Decimal("1"))])
    products = spark.createDataFrame([("p", "cat")], "product_id string, product_category_name string")
    reviews = spark.createDataFrame([("o", 5), ("o", 1), ("q", 2)], "order_id string, review_score int")
    row = commerce.category_review_score(lines, products, reviews).first()
    # pairs: o gives 2 lines x (5, 1), q gives 1 x 2 -> (5+1)*2 + 2 = 14 over 5 pairs
    assert row["avg_score_exact"] == pytest.approx(14 / 5)
    assert row["avg_score"] == 2


def test_monthly_sales_counts_each_order_once(spark):
    ts = dt.datetime
    orders = _orders(spark, [("a", "c", "x", ts(2023, 1, 5), None), ("b", "c", "x", ts(2023, 1, 9), None), ("z", "c", "x", ts(2023, 2, 1), None)])
    payments = spark.createDataFrame(
        [("a", Decimal("1.10")), ("a", Decimal("1.10")), ("b", Decimal("2.00")), ("unknown", Decimal("9"))], "order_id string, payment_value decimal(12,2)"
    )
    got = [(r["year"], r["month"], r["n_orders"], r["revenue"]) for r in commerce.monthly_sales(orders, payments).collect()]
    assert got == [(2023, 1, 2, Decimal("4.20"))]


def test_price_gaps_split_large_orders_like_one_sort(spark):
    import random

    rng = random.Random(4)
    rows = [("big", i, f"p{rng.randint(0, 30)}", "s", Decimal(rng.choice(["1.00", "2.50", "2.50", str(rng.randint(1, 400))]))) for i in range(600)]
    rows += [("small", i, "q", "s", Decimal(i)) for i in range(3)]
    lines = _lines(spark, rows).repartition(5)
    rows.sort(key=lambda r: (r[0], r[4], r[1], r[2]))
    wanted = [(b[0], b[2], float(b[4]), float(a[4]) if a and a[0] == b[0] else None) for a, b in zip([None, *rows], rows)]
    found = [
        (r.order_id, r.product_id, float(r.price), None if r.prev_price is None else float(r.prev_price))
        for r in commerce.item_price_gaps(lines).collect()
    ]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_rank_by_value_ranges_matches_window_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tablelens.functions.ranking import rank_desc_within

    rng = random.Random(9)
    rows = [("hot", rng.choice([None, 5, 5, rng.randint(0, 1000)])) for _ in range(2000)] + [("cold", v) for v in (3, 3, 1)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6).withColumn("id", F.monotonically_increasing_id())
    got = rank_desc_within(df, "g", "v").select("id", "rank")
    want = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))).alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_order_detail_lists_each_line_of_the_order(spark):
    orders = _orders(spark, [("o1", "c", "delivered", None, None), ("o2", "c", "delivered", None, None)])
    lines = spark.createDataFrame(
        [("o1", 1, "p", "s", Decimal("5"), Decimal("1")), ("o1", 2, "p", "s", Decimal("5"), Decimal("1")), ("o2", 1, "p", "s", Decimal("7"), Decimal("2"))],
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2), freight_value decimal(12,2)",
    )
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    sellers = spark.createDataFrame([("s", "Lyon")], "seller_id string, seller_city string")
    got = [tuple(r) for r in commerce.order_detail(orders, lines, products, sellers, "o1").collect()]
    assert got == [("o1", "toys", Decimal("5.00"), Decimal("1.00"), "Lyon")] * 2


def test_high_value_customers_sum_over_a_persons_ids(spark):
    orders = _orders(spark, [("o1", "c1", "x", None, None), ("o2", "c2", "x", None, None), ("o3", "c3", "x", None, None)])
    customers = spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c3", "bo")], "customer_id string, customer_unique_id string")
    paid = [("o1", Decimal("3000")), ("o1", Decimal("1000")), ("o2", Decimal("1000.01")), ("o3", Decimal("5000"))]
    payments = spark.createDataFrame(paid, "order_id string, payment_value decimal(12,2)")
    got = [tuple(r) for r in commerce.high_value_customers(customers, orders, payments).collect()]
    assert got == [("ann", Decimal("5000.01"))]


def test_review_score_counts_a_review_once_per_line(spark):
    lines = _lines(spark, [("a", 1, "p", "s", Decimal("1")), ("a", 2, "p", "s", Decimal("1")), ("b", 1, "q", "s", Decimal("1")), ("c", 1, "r", "s", Decimal("1"))])
    products = spark.createDataFrame([("p", "toys"), ("q", "toys"), ("r", None)], "product_id string, product_category_name string")
    reviews = spark.createDataFrame([("a", 5), ("b", 1), ("b", 2), ("c", 4)], "order_id string, review_score int")
    got = {r[0]: (r[1], r[2]) for r in commerce.category_review_score(lines, products, reviews).collect()}
    assert got == {"toys": (3, 3.25), None: (4, 4.0)}


def test_ranks_keep_rows_without_a_group(spark):
    from tablelens.functions.ranking import rank_desc_within

    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 7), (None, 9)], "g string, v int")
    assert {(r.g, r.v, r["rank"]) for r in rank_desc_within(rows, "g", "v").collect()} == {("a", 2, 1), ("a", 1, 2), (None, 9, 1), (None, 7, 2)}


def test_value_shared_by_most_rows_is_ranked_by_its_count(spark):
    from pyspark.sql import Window

    from tablelens.functions.ranking import auc_within, rank_desc_within

    rows = spark.range(20_000).select("id", (F.col("id") % 2).alias("g"), F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id") % 11).alias("v"))
    want = rows.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))).alias("rank"))
    got = rank_desc_within(rows, "g", "v").select("id", "rank")
    assert got.exceptAll(want).isEmpty() and got.count() == 20_000
    scored = spark.createDataFrame([("a", 3, True), ("a", 2, False), ("a", 2, True), ("a", 1, False), ("b", 1, True)], "g string, s int, y boolean")
    assert {r.g: r.auc for r in auc_within(scored, "g", "s", "y").collect()} == {"a": 0.875, "b": None}
