"""City, demand and review-text jobs over the stored marketplace tables, with the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import market
from tablelens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_city_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply and demand city by city, however the city is spelled, to see where sellers are missing."""
    return market.city_market(*_t(spark, data_dir, "sellers", "shoppers", "shop_orders", "order_lines"))


_CITY = "trim(regexp_replace(lower(strip_accents(regexp_extract({}, '^[^/,]*'))), ' +', ' ', 'g'), ' ')"

CITY_MARKET_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, MIN(seller_id) AS seller_id, MIN(price) AS price FROM order_lines GROUP BY ALL),
s AS (
  SELECT seller_state AS state, {_CITY.format("seller_city")} AS city, COUNT(DISTINCT seller_id) AS n, SUM(price) AS sold
  FROM sellers LEFT JOIN l USING (seller_id) GROUP BY ALL
), c AS (
  SELECT customer_state AS state, {_CITY.format("customer_city")} AS city, COUNT(DISTINCT customer_unique_id) AS n, SUM(price) AS bought
  FROM shoppers LEFT JOIN shop_orders USING (customer_id) LEFT JOIN l USING (order_id) GROUP BY ALL
)
SELECT state, city, COALESCE(s.n, 0), COALESCE(c.n, 0), COALESCE(sold, 0), COALESCE(bought, 0) FROM s FULL JOIN c USING (state, city)
"""


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each category will sell in the next three months, tried on the last three, for stock planning."""
    return market.demand_forecast(*_t(spark, data_dir, "shop_orders", "order_lines", "products"))


def run_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in the reviews of each category with the scores that go with them, to learn about complaints."""
    return market.review_words(*_t(spark, data_dir, "reviews", "order_lines", "products"))


REVIEW_WORDS_SQL = r"""
WITH c AS (SELECT DISTINCT order_id, lower(trim(product_category_name, ' ')) AS category FROM order_lines JOIN products USING (product_id)),
r AS (
  SELECT category, review_score, list_distinct([lower(w) FOR w IN regexp_extract_all(review_comment_message, '\p{L}[\p{L}\p{M}]*')]) AS words
  FROM (SELECT DISTINCT * FROM reviews WHERE review_comment_message IS NOT NULL) JOIN c USING (order_id)
), t AS (SELECT category, AVG(review_score) AS score FROM r GROUP BY category),
w AS (SELECT category, UNNEST(words) AS word, review_score FROM r)
SELECT w.category, word, COUNT(*), AVG(review_score), ANY_VALUE(score) FROM w JOIN t ON w.category IS NOT DISTINCT FROM t.category GROUP BY ALL
"""
