"""Customer, seller and basket jobs over the stored marketplace tables, with the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import customers
from tablelens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's recency, frequency and spending with scores from 1 to 5, for campaigns."""
    return customers.customer_rfm(*_t(spark, data_dir, "shoppers", "shop_orders", "payments"))


CUSTOMER_RFM_SQL = """
WITH paid AS (
  SELECT order_id, SUM(v) AS paid
  FROM (SELECT order_id, payment_sequential, MIN(payment_value) AS v FROM payments GROUP BY ALL) GROUP BY order_id
), p AS (
  SELECT customer_unique_id,
         date_diff('day', MAX(order_purchase_timestamp)::DATE, (SELECT MAX(order_purchase_timestamp)::DATE FROM shop_orders))::INTEGER AS recency_days,
         COUNT(*) AS frequency, COALESCE(SUM(paid), 0)::DECIMAL(22,2) AS monetary
  FROM shop_orders JOIN shoppers USING (customer_id) LEFT JOIN paid USING (order_id) GROUP BY customer_unique_id
)
SELECT *, (1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (RANK() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (RANK() OVER (ORDER BY monetary) - 1) // COUNT(*) OVER ())::INTEGER AS m_score
FROM p
"""


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who order again, month by month."""
    return customers.cohort_retention(*_t(spark, data_dir, "shoppers", "shop_orders"))


COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT DISTINCT customer_unique_id AS c, date_trunc('month', order_purchase_timestamp)::DATE AS m
  FROM shop_orders JOIN shoppers USING (customer_id)
), f AS (SELECT c, MIN(m) AS cohort FROM o GROUP BY c),
s AS (SELECT cohort, COUNT(*) AS size FROM f GROUP BY cohort),
cells AS (SELECT cohort, size, UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(m) FROM o)) + 1)) AS k FROM s),
a AS (SELECT cohort, date_diff('month', cohort, m) AS k, COUNT(*) AS n FROM o JOIN f USING (c) GROUP BY ALL)
SELECT cohort, k::INTEGER, size, COALESCE(n, 0), 100.0 * COALESCE(n, 0) / size FROM cells LEFT JOIN a USING (cohort, k)
"""


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, delivery and review figures of every seller, for partnerships and rewards."""
    return customers.seller_scorecard(*_t(spark, data_dir, "sellers", "order_lines", "shop_orders", "reviews"))


SELLER_SCORECARD_SQL = """
WITH l AS (SELECT order_id, order_item_id, MIN(seller_id) AS seller_id, MIN(price) AS price FROM order_lines GROUP BY ALL),
sales AS (SELECT seller_id, COUNT(DISTINCT order_id) AS n_orders, COUNT(*) AS n_lines, SUM(price) AS revenue FROM l GROUP BY seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM l),
d AS (
  SELECT seller_id, AVG(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)) AS days,
         100.0 * COUNT(*) FILTER (WHERE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) / COUNT(*) AS late
  FROM so JOIN shop_orders USING (order_id) WHERE order_delivered_customer_date IS NOT NULL GROUP BY seller_id
), r AS (SELECT seller_id, AVG(review_score) AS score FROM so JOIN (SELECT DISTINCT * FROM reviews) USING (order_id) GROUP BY seller_id)
SELECT seller_id, COALESCE(n_orders, 0), COALESCE(n_lines, 0), COALESCE(revenue, 0), days, late, score
FROM sellers LEFT JOIN sales USING (seller_id) LEFT JOIN d USING (seller_id) LEFT JOIN r USING (seller_id)
"""


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments don't match their lines, for the finance team."""
    return customers.payment_reconciliation(*_t(spark, data_dir, "shop_orders", "order_lines", "payments"))


PAYMENT_RECONCILIATION_SQL = """
WITH l AS (
  SELECT order_id, SUM(v) AS due
  FROM (SELECT order_id, order_item_id, MIN(price + freight_value) AS v FROM order_lines GROUP BY ALL) GROUP BY order_id
), p AS (
  SELECT order_id, SUM(v) AS paid
  FROM (SELECT order_id, payment_sequential, MIN(payment_value) AS v FROM payments GROUP BY ALL) GROUP BY order_id
), t AS (
  SELECT order_id, order_id IN (SELECT order_id FROM shop_orders) AS known, COALESCE(due, 0) AS due, COALESCE(paid, 0) AS paid
  FROM l FULL JOIN p USING (order_id)
)
SELECT order_id, known, due, paid, paid - due FROM t WHERE paid != due OR NOT known
"""


def run_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, with confidence and lift, for recommendations."""
    return customers.bought_together(*_t(spark, data_dir, "order_lines"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT a, b, p.n, p.n / sa.n, p.n / sb.n, p.n::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (sa.n::DOUBLE * sb.n)
FROM p JOIN s sa ON sa.product_id = a JOIN s sb ON sb.product_id = b
"""
