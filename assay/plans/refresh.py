"""Rebuild every compliance report in dependency order.

Coding updates run first and the updated account master (with main leads
assigned) is written once; every later report reads that table.  Each report
replaces its own table (a full refresh, never an append) and is published as a
view of the same name.

Reports are grouped in levels.  A report reads only the source tables, the
written master and reports of earlier levels, so the reports of one level are
submitted as concurrent Spark jobs (``parallel_jobs`` at a time).  Reports
that others build on (held contracts, eligible leads) are handed to the next
levels as the tables just written, so the joins behind them run once per
refresh instead of once per report that needs them.  Account-lead pairs are
made anew where they are needed, as reading them back would shuffle them.  The
result is one row per report with its location and the row count read back
from the written table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.plans import audits, contracts, exclusions, prices, roster

# Reports in the order their inputs become available; the coding step comes first.
REPORT_ORDER = [
    ("apply_programme_coding", audits.apply_programme_coding),
    ("completed_coding_lookup", audits.completed_coding_lookup),
    ("held_contracts", contracts.held_contracts),
    ("held_lead_list", contracts.held_lead_list),
    ("program_account_list", contracts.program_account_list),
    ("main_lead_assignment", lambda t: contracts.main_lead_assignment(t, tie_breaker=True)),
    ("eligible_leads", contracts.eligible_leads),
    ("expected_wac_pairs", contracts.expected_wac_pairs),
    ("expected_phs_pairs", contracts.expected_phs_pairs),
    ("missing_wac_contracts", contracts.missing_wac_contracts),
    ("missing_phs_contracts", contracts.missing_phs_contracts),
    ("wac_submission", contracts.wac_submission),
    ("phs_submission", contracts.phs_submission),
    ("adhoc_contracts", contracts.adhoc_contracts),
    ("adhoc_submission", contracts.adhoc_submission),
    ("uncoded_holders", exclusions.uncoded_holders),
    ("termed_holders", exclusions.termed_holders),
    ("override_leads", exclusions.override_leads),
    ("c34_leads", exclusions.c34_leads),
    ("program_leads", exclusions.program_leads),
    ("program_violations", exclusions.program_violations),
    ("program_violation_summary", exclusions.program_violation_summary),
    ("listed_leads", exclusions.listed_leads),
    ("expansion_mismatch", exclusions.expansion_mismatch),
    ("non_ordering_accounts", audits.non_ordering_accounts),
    ("misclassified_accounts", audits.misclassified_accounts),
    ("business_type_exceptions", audits.business_type_exceptions),
    ("delivery_document_exceptions", audits.delivery_document_exceptions),
    ("retail_exception_list", audits.retail_exception_list),
    ("pharmacy_pays_bill", audits.pharmacy_pays_bill),
    ("channel_mismatch", audits.channel_mismatch),
    ("multi_chain_pairs", audits.multi_chain_pairs),
    ("multi_chain_entities", audits.multi_chain_entities),
    ("multi_group_pairs", audits.multi_group_pairs),
    ("multi_group_entities", audits.multi_group_entities),
    ("generics_duplicate_ids", audits.generics_duplicate_ids),
    ("duplicate_generics_accounts", audits.duplicate_generics_accounts),
    ("confirm_accounts", audits.confirm_accounts),
    ("termed_entities", audits.termed_entities),
    ("wac_eligibility", audits.wac_eligibility),
    ("phs_eligibility", audits.phs_eligibility),
    ("coding_audit", audits.coding_audit),
    ("activated_accounts", audits.activated_accounts),
    ("unknown_entities", audits.unknown_entities),
    ("price_lists", prices.price_lists),
    ("combined_prices", prices.combined_prices),
    ("priced_lead_check", prices.priced_lead_check),
    ("extended_accounts", roster.extended_accounts),
    ("roster_accounts", roster.roster_accounts),
    ("vendor_codes", roster.vendor_codes),
    ("vendor_priority", roster.vendor_priority),
    ("member_roster", roster.member_roster),
    ("wac_roster", roster.wac_roster),
    ("wac_roster_gaps", roster.wac_roster_gaps),
    ("member_roster_gaps", roster.member_roster_gaps),
    ("termed_account_counts", roster.termed_account_counts),
    ("roster_totals", roster.roster_totals),
]
DATED = {"termed_holders", "termed_entities", "termed_account_counts", "roster_totals"}
# Level of each report that reads another report; every other report is level 0.
LEVELS = {
    "held_lead_list": 1, "main_lead_assignment": 1, "expected_wac_pairs": 1, "expected_phs_pairs": 1,
    "adhoc_contracts": 1, "uncoded_holders": 1, "termed_holders": 1, "override_leads": 1, "c34_leads": 1,
    "program_leads": 1, "program_violations": 1, "program_violation_summary": 1, "listed_leads": 1,
    "expansion_mismatch": 1,
    "missing_wac_contracts": 2, "missing_phs_contracts": 2,
    "wac_submission": 3, "phs_submission": 3,
    "adhoc_submission": 4,
}
# Reports that later levels read back as tables.
SHARED = {"held_contracts", "program_account_list", "eligible_leads", "wac_submission"}
CODING = ("apply_programme_coding", "completed_coding_lookup")


def refresh_reports(spark: SparkSession, t, out_root: str, as_of: dt.date | None = None,
                    reports: list[str] | None = None, parallel_jobs: int = 8) -> DataFrame:
    """Write every report under ``out_root/<name>`` and publish a view per report."""
    out_root = out_root.rstrip("/")
    master_path = f"{out_root}/account_master"
    coded = audits.coded_accounts(t)
    coded = contracts.accounts_with_main_lead(t.with_tables(accounts=coded), tie_breaker=True)
    coded.write.mode("overwrite").parquet(master_path)
    source = t.with_tables(accounts=spark.read.parquet(master_path))
    # The coding step itself is reported against the master as it was before the update.
    chosen = [(name, build) for name, build in REPORT_ORDER if reports is None or name in reports]
    done: dict[str, tuple[str, int]] = {}

    def write_report(item, inputs) -> tuple[str, tuple[str, int]]:
        name, build = item
        inputs = t if name in CODING else inputs
        frame = build(inputs, as_of=as_of) if name in DATED else build(inputs)
        path = f"{out_root}/{name}"
        frame.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
        table.createOrReplaceTempView(name)
        return name, (path, table.count())

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for level in sorted({LEVELS.get(name, 0) for name, _ in chosen}):
            shared = {name: spark.read.parquet(path) for name, (path, _) in done.items() if name in SHARED}
            inputs = source.with_tables(**shared)
            batch = [item for item in chosen if LEVELS.get(item[0], 0) == level]
            done.update(pool.map(lambda item: write_report(item, inputs), batch))
    rows = [(position, name, *done[name]) for position, (name, _) in enumerate(chosen)]
    return spark.createDataFrame(rows, "position int, report string, location string, row_count bigint")
