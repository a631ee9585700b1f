"""Physical plan shape of the report jobs: JVM-only expressions, pruning, pre-join aggregation."""

from __future__ import annotations

import pytest

from hydrolens.operators import operations as ops
from hydrolens.plans import executive, finance, operations, service, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [finance.billing_kpis, finance.customer_segments,
                                 service.water_kpis, operations.rolling_averages,
                                 operations.nrw_anomalies, executive.executive_scorecard])
def test_report_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_billing_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(finance.monthly_revenue(spark, sf001))
    assert "ReadSchema: struct<date:string,paid:double>" in plan


def test_monthly_series_aggregates_before_join(spark, sf001):
    df = ops.monthly_nrw(tables.production(spark, sf001), tables.billing(spark, sf001))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0
    below = optimized[join_at:]
    assert below.count("Aggregate [") >= 2
