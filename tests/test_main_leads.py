"""Main leads stored anew: the updates are in, all else is as it was, and nothing is left to update."""

from __future__ import annotations

import datetime as dt
import os

from assay.plans.contracts import contract_coverage, main_lead_master_updates, store_main_leads
from assay.sources import Tables
from assay.sources.versions import current_version, read_current


def test_stored_leads_take_the_updates(spark, data_root, workdir):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    before = {r.cust_acct_id: r for r in t.account_main_leads.collect()}
    updates = {r.cust_acct_id: r.new_main_lead for r in store_main_leads(t, workdir, dt.date(2024, 12, 31), tie_breaker=True).collect()}
    stored = read_current(spark, f"{workdir}/main_leads")
    after = {r.cust_acct_id: r for r in stored.collect()}
    assert updates and after.keys() == before.keys() | updates.keys()
    assert all(after[i].main_lead == updates[i] if i in updates else after[i] == before[i] for i in after)
    t = t.with_tables(account_main_leads=stored)
    assert main_lead_master_updates(t, tie_breaker=True).count() == 0
    store_main_leads(t, workdir, dt.date(2025, 1, 31), tie_breaker=True)
    assert current_version(spark, f"{workdir}/main_leads") == 2 and read_current(spark, f"{workdir}/main_leads").count() == len(after)


def test_coverage_up_to_the_last_day_is_not_open(spark):
    day = dt.date
    rows = [(1, "a", "L", day(2024, 1, 1), day(9999, 12, 31)), (2, "b", "L", day(2024, 1, 1), None), (3, "b", "L", day(2025, 1, 1), day(2025, 2, 1))]
    holdings = spark.createDataFrame(rows, "holding_id long, cust_acct_id string, cntrct_lead_id string, elig_start date, elig_end date")
    found = {r.cust_acct_id: r.covered_to for r in contract_coverage(Tables(spark, overrides={"holdings": holdings})).collect()}
    assert found == {"a": day(9999, 12, 31), "b": None}
