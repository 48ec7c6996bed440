"""Plan checks: no cartesian products, filters reach the scan, no Python in report plans."""

from __future__ import annotations

import os

import pytest

from assay import jobs

REPORTS = ["held_contracts", "expected_phs_pairs", "missing_phs_contracts", "member_roster", "program_violations",
           "layer_reconciliation", "profit_by_category", "hierarchy_classification", "bronze_to_silver",
           "account_history_scd2", "silver_to_gold_upsert", "combined_prices", "roster_totals"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_pruning_reach_the_scan(spark, data_root):
    plan = physical_plan(jobs.business_type_exceptions(spark, os.path.join(data_root, "sf0.001")))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "Not(EqualTo(cust_chn_id,989))" in pushed and "In(acct_classification" in pushed
    assert "promo_1" not in plan.split("ReadSchema")[1]
