"""Missing contracts and their submissions: right with repeated accounts and leads, and no shuffle of account-lead pairs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from assay.plans import contracts
from assay.sources import Tables

ACCOUNT = ["cust_acct_id", "cust_acct_name", "entity_type", "pvp_participation_flag", "acct_classification", "phs_340b_id",
           "national_grp_cd", "status", "cust_chn_id", "active_cust_ind", "chnl_typ"]
LEAD = ["lead", "lead_unformatted", "lead_name", "lead_type", "pvp_flag", "expansion", "phs", "wac", "dmem_prio", "dmem_pref"]


@pytest.fixture()
def tables(spark):
    """Made-up accounts, leads and holdings, with an account and a lead that come twice."""
    live = ("ACTIVE", "001", "A", "20")
    accounts = [("1", "One", "CAH", "Y", "004", "x1", "g", *live), ("1", "One", "DSH", "N", "005", "x1", "g", *live),
                ("2", "Two", "DSH", None, "005", "x2", "g", *live), ("3", "Three A34", "DSH", "TRUE", "003", "x3", "g", *live),
                ("4", "Four", "DSH", "Y", "004", "x4", "g", "INACTIVE", *live[1:])]
    leads = [("10", "10", "ten", "ONE", "Y", "Y", "Yes", "Yes", "1", "A"), ("10", "10", "ten too", "ONE", "Y", "N", "Yes", "Yes", "2", "A"),
             ("11", "11", "eleven", "ONE", "N", "N", "Yes", "No", "1", "B"), ("12", "12", "twelve", "ONE", "Y", None, "No", "Yes", "1", "C")]
    dates = "sales_curmth decimal(18,2), hrsa_start_date date, hrsa_term_date date"
    a = spark.createDataFrame([(*row, None, None, None) for row in accounts], ", ".join(f"{c} string" for c in ACCOUNT) + ", " + dates)
    held = spark.createDataFrame([("1", "11"), ("1", "11"), ("2", None), ("3", "12")], "cust_acct_id string, cntrct_lead_id string") \
        .selectExpr("*", "'' as prty_cont", "'' as markup_cont", "'' as cont_prefd")
    return Tables(spark, overrides={"accounts": a, "holdings": held, "leads": spark.createDataFrame(leads, ", ".join(f"{c} string" for c in LEAD))})


def test_repeats_stay_in_the_report_and_not_in_the_submission(tables):
    missing = Counter((r.cust_acct_id, r.lead, r.lead_name) for r in contracts.missing_phs_contracts(tables).collect())
    # Account 1 matches both rows of lead 10 by its first row and one by its second; each comes once per name and master row.
    assert missing == {("1", "10", "ten"): 6, ("1", "10", "ten too"): 6, ("2", "10", "ten"): 1, ("2", "10", "ten too"): 1, ("2", "11", "eleven"): 1}
    submitted = Counter((r.cust_acct_id, r.lead, r.dmem_prio) for r in contracts.phs_submission(tables).collect())
    assert submitted == dict.fromkeys([("1", "10", "1"), ("1", "10", "2"), ("2", "10", "1"), ("2", "10", "2"), ("2", "11", "1")], 1)
    wac = Counter((r.cust_acct_id, r.lead, r.lead_name) for r in contracts.wac_submission(tables).collect())
    assert wac == {("3", "10", "ten"): 1, ("3", "10", "ten too"): 1}


@pytest.mark.parametrize("report", ["missing_phs_contracts", "missing_wac_contracts", "phs_submission", "wac_submission"])
def test_pairs_are_not_shuffled(tables, report):
    plan = getattr(contracts, report)(tables)._jdf.queryExecution().executedPlan().toString().splitlines()
    last_join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert "kind" in plan[last_join] and not any("Exchange" in line for line in plan[:last_join])


def test_trend_counts_pairs_without_dealing_them_out(tables):
    holdings = tables.holdings.selectExpr("*", "timestamp'2024-02-03 00:00:00' as loaded_at")
    trend = contracts.missing_contract_trend(tables.with_tables(holdings=holdings))
    # PHS: accounts 1 and 2 with leads 10 and 11; account 1 holds 11. WAC: account 3 with leads 10 and 12; it holds 12.
    assert {(r.program, str(r.month), r.expected_pairs, r.held_pairs, r.missing_pairs) for r in trend.collect()} \
        == {("PHS", "2024-02-01", 4, 1, 3), ("WAC", "2024-02-01", 2, 1, 1)}
    assert not re.search(r"hashpartitioning\(cust_acct_id#\d+, lead#", trend._jdf.queryExecution().executedPlan().toString())
