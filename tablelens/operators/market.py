"""Cities, demand and review texts of the marketplace: where sellers are missing, what will sell, what customers say.

Copies of order lines count once: rows equal in order and item number are copies of each other.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import month_start
from tablelens.operators.customers import MONEY, lines_once
from tablelens.session import checkpoint_root

TREND_MONTHS = 12


@cache
def _accents() -> tuple[str, str]:
    """Arguments of ``translate`` that turn accented letters into plain ones and drop loose accents."""
    letters, marks = {}, set()
    for char in map(chr, range(sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", char)
        if parts != char and char.isalpha():
            split_off = [p for p in parts[1:] if unicodedata.combining(p)]
            marks.update(split_off)
            if len(split_off) == len(parts) - 1:
                letters[char] = parts[0]
    return "".join([*letters, *sorted(marks)]), "".join(letters.values())


def merged_city(city: Column) -> Column:
    """One spelling of a city: no text after a slash or comma, no accents, lower case, single spaces."""
    name = F.substring_index(F.substring_index(city, "/", 1), ",", 1)
    return F.trim(F.regexp_replace(F.lower(F.translate(name, *_accents())), " +", " "))


def category_name(name: str = "product_category_name") -> Column:
    return F.lower(F.trim(F.col(name))).alias("category")


def city_market(sellers: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers, customers, and what is sold from and bought in each city of each state.

    Lines are summed per seller and per order before they meet any city, and every source is summed
    per city before the sources are put together, so a large city is no large group.
    """
    lines = lines_once(items.select("order_id", "order_item_id", "seller_id", "price"))
    sold = lines.groupBy("seller_id").agg(F.sum("price").alias("sold"))
    spent = lines.groupBy("order_id").agg(F.sum("price").alias("spent"))
    bought = orders.select("order_id", "customer_id").join(spent, "order_id").groupBy("customer_id").agg(F.sum("spent").alias("bought"))
    seller_side = (
        sellers.select("seller_id", F.col("seller_state").alias("state"), merged_city(F.col("seller_city")).alias("city"))
        .join(sold, "seller_id", "left").groupBy("state", "city").agg(F.count("*").alias("n_sellers"), F.sum("sold").alias("sold"))
    )
    addresses = customers.select(
        "customer_id", "customer_unique_id", F.col("customer_state").alias("state"), merged_city(F.col("customer_city")).alias("city")
    ).join(bought, "customer_id", "left")
    persons = addresses.groupBy("state", "city", "customer_unique_id").agg(F.sum("bought").alias("bought"))
    customer_side = persons.groupBy("state", "city").agg(F.count("customer_unique_id").alias("n_customers"), F.sum("bought").alias("bought"))
    both = seller_side.unionByName(customer_side, allowMissingColumns=True).groupBy("state", "city")
    return both.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_sellers", "n_customers")],
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in ("sold", "bought")],
    )


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per category and month: three past months with a forecast made before them, and the next three.

    The latest month of purchase is unfinished and left out. Lines per day of all categories together
    follow a straight line through the last ``TREND_MONTHS`` months; a category's forecast is its
    share of those months' lines. Small categories borrow the common trend that way instead of
    extending their own noise. Monthly counts are written once and are all that later steps read.
    """
    checkpoint_root(orders.sparkSession)
    months = orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    last = orders.agg(F.add_months(month_start(F.max("order_purchase_timestamp")), -1).alias("last"))
    counts = (
        lines_once(items.select("order_id", "order_item_id", "product_id")).join(months, "order_id")
        .join(products.select("product_id", category_name()), "product_id")
        .groupBy("category", "month").agg(F.count("*").alias("n_lines"))
        .crossJoin(F.broadcast(last)).where("month <= last").checkpoint()
    )
    known_until = F.explode(F.array(F.add_months("last", -3), F.col("last"))).alias("until")
    recent = counts.select("*", known_until).where(F.col("month").between(F.add_months("until", 1 - TREND_MONTHS), F.col("until")))
    number = F.months_between("month", "until")
    by_month = recent.groupBy("until", "month").agg(F.sum("n_lines").alias("n"))
    # Months without any line count too, from the first month that has one.
    spans = by_month.groupBy("until").agg(F.explode(F.sequence(F.min("month"), F.first("until"), F.expr("interval 1 month"))).alias("month"))
    daily = F.coalesce("n", F.lit(0)) / F.dayofmonth(F.last_day("month"))
    trend = spans.join(by_month, ["until", "month"], "left").groupBy("until").agg(
        F.coalesce(F.regr_slope(daily, number), F.lit(0.0)).alias("slope"), F.avg(daily).alias("mean"), F.avg(number).alias("middle"),
        F.sum("n").alias("total"),
    )
    shares = recent.groupBy("category", "until").agg(F.sum("n_lines").alias("own"))
    ahead = F.explode(F.sequence(F.lit(-2), F.lit(3))).alias("ahead")
    cells = counts.select("category", "last").distinct().select("category", "last", ahead).select(
        "category", F.add_months("last", F.col("ahead")).alias("month"), (F.col("ahead") <= 0).alias("past"),
        F.add_months("last", F.when(F.col("ahead") <= 0, -3).otherwise(0)).alias("until"),
    )

    def same(a: str, b: str, *keys: str) -> Column:
        match = F.lit(True)
        for key in keys:
            match = match & F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}"))
        return match

    per_day = F.greatest(F.lit(0.0), F.col("mean") + F.col("slope") * (F.months_between("cell.month", "cell.until") - F.col("middle")))
    expected = per_day * F.dayofmonth(F.last_day("cell.month")) * F.col("own") / F.col("total")
    return (
        cells.alias("cell").join(counts.alias("count"), same("cell", "count", "category", "month"), "left")
        .join(shares.alias("share"), same("cell", "share", "category", "until"), "left")
        .join(F.broadcast(trend).alias("trend"), same("cell", "trend", "until"), "left")
        .select(
            "cell.category", "cell.month", F.when(F.col("past"), F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
            F.coalesce(expected, F.lit(0.0)).alias("forecast"),
        )
    )


def review_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every word of each category's review messages, with its reviews' mean score and the category's.

    A word counts once per review. Scores are summed per category and word before the shuffle; a
    null in each review's list of words carries the total of its category.
    """
    categories = (
        items.select("order_id", "product_id").join(products.select("product_id", category_name()), "product_id")
        .select("order_id", "category").distinct()
    )
    found = F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}[\p{L}\p{M}]*)"))
    words = F.array_append(F.array_distinct(F.transform(found, F.lower)), F.lit(None).cast("string"))
    messages = reviews.where(F.col("review_comment_message").isNotNull()).distinct().select("order_id", "review_score", words.alias("words"))
    sums = (
        messages.join(categories, "order_id").select("category", "review_score", F.explode("words").alias("word"))
        .groupBy("category", "word").agg(F.count("*").alias("n_reviews"), F.avg("review_score").alias("mean_score"))
    )
    totals = sums.where("word is null").select(F.col("category").alias("of"), F.col("mean_score").alias("category_score"))
    return sums.where("word is not null").join(totals, F.col("category").eqNullSafe(F.col("of"))).drop("of")
