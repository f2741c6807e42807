"""Physical-plan properties: one scan, broadcast lookups, no Python in the plan."""

from __future__ import annotations

import pytest

from torquebook.plans import runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_summary_scans_the_fact_once(spark, sf001):
    plan = plan_text(runs.kpi_summary(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_region_lookup_is_broadcast(spark, sf001):
    plan = plan_text(runs.regional_market(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = plan_text(runs.brand_share_trend(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<year:int,brand:string,sale_price_usd:decimal(12,2)>" in scan


@pytest.mark.parametrize(
    "name",
    ["regional_market", "yearly_growth", "market_potential", "evaluate_measures", "merge_new_sales", "overview_page"],
)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_text(getattr(runs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
