"""Report rules on small made-up account rows: arms, nulls and repeated keys."""

from __future__ import annotations

import pytest

from assay.plans import contracts
from assay.operators.changes import DuplicateSourceError
from assay.plans import audits, contracts, roster
from assay.sources import Tables

ACCOUNT_COLS = ["cust_acct_id", "cust_acct_name", "phs_340b_id", "entity_type", "status", "acct_classification",
                "cust_chn_id", "national_grp_cd", "national_subgrp_cd", "promo_1", "promo_2", "promo_3", "promo_4",
                "promo_5", "promo_6", "bus_typ_cd", "home_dc_id", "pvp_participation_flag", "active_cust_ind",
                "chnl_typ"]


def accounts(spark, rows):
    full = [dict(zip(ACCOUNT_COLS, [None] * len(ACCOUNT_COLS)), **r) for r in rows]
    schema = ", ".join(f"{c} string" for c in ACCOUNT_COLS)
    return spark.createDataFrame([tuple(r[c] for c in ACCOUNT_COLS) for r in full], schema)


def ref_lists(spark, rows):
    return spark.createDataFrame([(i, name, code, None, detail, None) for i, (name, code, detail) in enumerate(rows)],
                                 "entry_id long, list_name string, code string, sub_code string, detail string, "
                                 "flag string")


def test_vendor_codes_and_priority_swaps(spark):
    # Made-up vendor slots: M2, an unknown code, CA.
    t = Tables(spark, overrides={
        "accounts": accounts(spark, [{"cust_acct_id": "1", "promo_1": "M2xx", "promo_2": "ZZ", "promo_3": "CA"},
                                     {"cust_acct_id": "2", "promo_1": "ZZ"}]),
        "ref_lists": ref_lists(spark, [("vendor_code", "M2", None), ("vendor_code", "CA", None)])})
    codes = {r.cust_acct_id: tuple(r)[1:] for r in roster.vendor_codes(t).collect()}
    assert codes == {"1": ("M2", "CA", "")}
    final = {r.cust_acct_id: tuple(r)[1:] for r in roster.vendor_priority(t).collect()}
    assert final == {"1": ("CA", "M2", "")}


def test_groups_0240_and_0740_are_one_group(spark):
    rows = [{"cust_acct_id": "1", "phs_340b_id": "E1", "acct_classification": "004", "status": "Active",
             "cust_chn_id": "100", "national_grp_cd": "0240"},
            {"cust_acct_id": "2", "phs_340b_id": "E1", "acct_classification": "005", "status": "ACTIVE",
             "cust_chn_id": "100", "national_grp_cd": "0740"},
            {"cust_acct_id": "3", "phs_340b_id": "E2", "acct_classification": "004", "status": "ACTIVE",
             "cust_chn_id": "100", "national_grp_cd": "0240"},
            {"cust_acct_id": "4", "phs_340b_id": "E2", "acct_classification": "004", "status": "ACTIVE",
             "cust_chn_id": "100", "national_grp_cd": "0500"}]
    t = Tables(spark, overrides={"accounts": accounts(spark, rows)})
    assert sorted(r.cust_acct_id for r in audits.multi_group_entities(t).collect()) == ["3", "4"]


def test_named_match_with_null_name_does_not_drop(spark):
    rows = [{"cust_acct_id": "1", "status": "ACTIVE", "cust_chn_id": "100", "home_dc_id": "1"},
            {"cust_acct_id": "2", "cust_acct_name": "Named", "status": "ACTIVE", "cust_chn_id": "100",
             "home_dc_id": "1"}]
    t = Tables(spark, overrides={"accounts": accounts(spark, rows),
                                 "ref_lists": ref_lists(spark, [("non_ordering", "1", None),
                                                                ("non_ordering", "2", None)]),
                                 "entity_registry": spark.createDataFrame([], "entity_id string, entity_name string")})
    assert [r.cust_acct_id for r in roster.wac_roster_gaps(t).collect()] == ["1"]


def test_main_lead_two_sources_fail_without_tie_breaker(spark):
    acct = accounts(spark, [{"cust_acct_id": "1", "cust_acct_name": "X", "status": "ACTIVE", "cust_chn_id": "100",
                             "acct_classification": "004", "entity_type": "CAN", "active_cust_ind": "A",
                             "chnl_typ": "20"}])
    holdings = spark.createDataFrame([(1, "1", "178018", "1", "", "Y"), (2, "1", "181126", "1", "", "Y")],
                                     "holding_id long, cust_acct_id string, cntrct_lead_id string, prty_cont string, "
                                     "markup_cont string, cont_prefd string")
    leads = spark.createDataFrame([("178018", "178018", "A", "ONE"), ("181126", "181126", "B", "ONE")],
                                  "lead string, lead_unformatted string, lead_name string, lead_type string")
    t = Tables(spark, overrides={"accounts": acct, "holdings": holdings, "leads": leads,
                                 "ref_lists": ref_lists(spark, [("entity_expansion", "CAN", "Y")])})
    with pytest.raises(DuplicateSourceError):
        contracts.main_lead_assignment(t).collect()
    assert [tuple(r) for r in contracts.main_lead_assignment(t, tie_breaker=True).collect()] == [("1", "178018")]


def test_contract_coverage_takes_more_tasks_for_more_holdings(spark, monkeypatch):
    monkeypatch.setattr(contracts, "HOLDINGS_PER_TASK", 10)
    holdings = spark.range(400).selectExpr("cast(id % 50 as string) cust_acct_id", "concat('L', id % 2) cntrct_lead_id", "id holding_id",
                                           "date_add(date'2024-01-01', cast(id as int)) elig_start", "date_add(date'2024-01-01', cast(id as int)) elig_end")
    periods = contracts.contract_coverage(Tables(spark, overrides={"holdings": holdings}))
    assert periods.count() == 400 and periods.rdd.getNumPartitions() == 40
