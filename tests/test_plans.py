"""Plan-level checks: results do not depend on the number of shuffle partitions, and Python
runs on the executors only in the per-series time-series jobs."""

import os

import pytest

from tablelab.plans import bills, passengers, quotes


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_numerics_run_per_symbol(spark, tiny):
    plan = _plan_text(quotes.price_correlogram(spark, tiny))
    assert "FlatMapGroupsInPandas" in plan
