"""City, demand and review-text jobs against plain SQL and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tablelens.operators import market
from tablelens.plans import market_jobs
from tests.conftest import normalise


@pytest.mark.parametrize("name", ["city_market", "review_words"])
def test_matches_sql(spark, sf001, odd_dir, duck, duck_odd, name):
    for folder, oracle in ((sf001, duck), (odd_dir, duck_odd)):
        got = getattr(market_jobs, f"run_{name}")(spark, folder)
        assert normalise(got.collect()) == oracle.rows(getattr(market_jobs, f"{name.upper()}_SQL"))


def test_spellings_of_a_city(spark):
    spellings = ["São Paulo", "são  paulo ", " SAO PAULO / SP", "sao paulo, brasil", "SÃO PAULO,/"]
    rows = spark.createDataFrame([(s,) for s in [*spellings, None, "/", "Ålesund", "Ålesund"]], "city string")
    got = [r[0] for r in rows.select(market.merged_city(rows.city)).collect()]
    assert got == ["sao paulo"] * 5 + [None, "", "alesund", "alesund"]


def test_forecast(spark, sf001):
    rows = market_jobs.run_demand_forecast(spark, sf001).collect()
    months = sorted({r.month for r in rows})
    assert len(months) == 6 and len(rows) == 6 * len({r.category for r in rows})
    assert all(r.forecast >= 0 and (r.n_lines is None) == (r.month > months[2]) for r in rows)


def made_up_sales(spark, per_month):
    """Orders of one line each; ``per_month`` has the lines of category a, and b sells a third of that."""
    orders, lines = [], []
    for i, n in enumerate(per_month):
        for k in range(n + n // 3):
            orders.append((f"{i}-{k}", dt.datetime(2023 + i // 12, i % 12 + 1, 1 + k % 28)))
            lines.append((f"{i}-{k}", 1, "a" if k < n else "b"))
    products = spark.createDataFrame([("a", " A "), ("b", None)], "product_id string, product_category_name string")
    return (
        spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(lines + lines[:50], "order_id string, order_item_id int, product_id string"),
        products,
    )


def test_forecast_follows_the_trend(spark):
    got = {(r.category, r.month): r for r in market.demand_forecast(*made_up_sales(spark, [90 + 9 * i for i in range(16)])).collect()}
    assert len(got) == 12
    for i, month in enumerate([dt.date(2024, m, 1) for m in range(1, 7)]):
        expected = 90 + 9 * (12 + i)
        assert got["a", month].forecast == pytest.approx(expected, rel=0.08)
        assert got[None, month].forecast == pytest.approx(expected / 3, rel=0.08)
        assert got["a", month].n_lines == (expected if i < 3 else None)


def test_forecast_of_a_short_history(spark):
    got = market.demand_forecast(*made_up_sales(spark, [30, 3])).collect()
    assert len(got) == 12 and {r.forecast for r in got if r.month <= dt.date(2023, 1, 1)} == {0.0}
    assert sum(r.forecast for r in got if r.month == dt.date(2023, 3, 1)) == pytest.approx(40)
    assert market.demand_forecast(*made_up_sales(spark, [5])).count() == 0
