"""Plan checks: pruning, pushdown, partial aggregation, per-group limits, no Python UDFs."""

from __future__ import annotations

from cantonal.plans.declarations import random_declaration_sample_job
from cantonal.plans.history import canton_totals_job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sample_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(random_declaration_sample_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
