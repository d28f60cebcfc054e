"""Physical plan properties that matter at scale: pushdown, pruning, top-k and map-side limits."""

from __future__ import annotations
from tablelens.plans import passenger_jobs as pj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sample_is_a_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(pj.run_sample_rows(spark, sf001))


def test_numeric_profile_reads_the_table_twice_at_most(spark, sf001):
    # One wide aggregate, plus one pass that counts values for the exact quartiles.
    plan = _plan(pj.run_describe_numeric(spark, sf001))
    assert plan.count("FileScan parquet") <= 2
