"""Job entry points: ``job(spark, base_dir) -> DataFrame``.

Each job reads the named Parquet tables under ``base_dir`` (see
``assay.sources.Tables``) and returns its report as a lazy DataFrame; the
caller decides whether to write, count or collect it.  Jobs that must write
(refresh, reload, layered loads) put their tables in a new folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from assay.plans import (audits, contracts, exclusions, forecasts, linkage, loads, pipeline, prices, profit, reconcile,
                         refresh, roster)
from assay.session import scratch_dir
from assay.sources import Tables

# Reporting date of the dated reports: the end of the period the tables cover.
AS_OF = dt.date(2024, 12, 31)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# Account audits
def non_ordering_accounts(spark, base_dir) -> DataFrame:
    return audits.non_ordering_accounts(_t(spark, base_dir))


def misclassified_accounts(spark, base_dir) -> DataFrame:
    return audits.misclassified_accounts(_t(spark, base_dir))


def business_type_exceptions(spark, base_dir) -> DataFrame:
    return audits.business_type_exceptions(_t(spark, base_dir))


def delivery_document_exceptions(spark, base_dir) -> DataFrame:
    return audits.delivery_document_exceptions(_t(spark, base_dir))


def pharmacy_pays_bill(spark, base_dir) -> DataFrame:
    return audits.pharmacy_pays_bill(_t(spark, base_dir))


def retail_exception_list(spark, base_dir) -> DataFrame:
    return audits.retail_exception_list(_t(spark, base_dir))


def channel_mismatch(spark, base_dir) -> DataFrame:
    return audits.channel_mismatch(_t(spark, base_dir))


def multi_chain_entities(spark, base_dir) -> DataFrame:
    return audits.multi_chain_entities(_t(spark, base_dir))


def multi_chain_pairs(spark, base_dir) -> DataFrame:
    return audits.multi_chain_pairs(_t(spark, base_dir))


def multi_group_entities(spark, base_dir) -> DataFrame:
    return audits.multi_group_entities(_t(spark, base_dir))


def multi_group_pairs(spark, base_dir) -> DataFrame:
    return audits.multi_group_pairs(_t(spark, base_dir))


def duplicate_generics_accounts(spark, base_dir) -> DataFrame:
    return audits.duplicate_generics_accounts(_t(spark, base_dir))


def generics_duplicate_ids(spark, base_dir) -> DataFrame:
    return audits.generics_duplicate_ids(_t(spark, base_dir))


def confirm_accounts(spark, base_dir) -> DataFrame:
    return audits.confirm_accounts(_t(spark, base_dir))


def termed_entities(spark, base_dir) -> DataFrame:
    return audits.termed_entities(_t(spark, base_dir), as_of=AS_OF)


def wac_eligibility(spark, base_dir) -> DataFrame:
    return audits.wac_eligibility(_t(spark, base_dir))


def phs_eligibility(spark, base_dir) -> DataFrame:
    return audits.phs_eligibility(_t(spark, base_dir))


def apply_programme_coding(spark, base_dir) -> DataFrame:
    return audits.apply_programme_coding(_t(spark, base_dir))


def completed_coding_lookup(spark, base_dir) -> DataFrame:
    return audits.completed_coding_lookup(_t(spark, base_dir))


def coding_audit(spark, base_dir) -> DataFrame:
    return audits.coding_audit(_t(spark, base_dir))


def activated_accounts(spark, base_dir) -> DataFrame:
    return audits.activated_accounts(_t(spark, base_dir))


def unknown_entities(spark, base_dir) -> DataFrame:
    return audits.unknown_entities(_t(spark, base_dir))


# Contract membership
def held_contracts(spark, base_dir) -> DataFrame:
    return contracts.held_contracts(_t(spark, base_dir))


def held_lead_list(spark, base_dir) -> DataFrame:
    return contracts.held_lead_list(_t(spark, base_dir))


def program_account_list(spark, base_dir) -> DataFrame:
    return contracts.program_account_list(_t(spark, base_dir))


def main_lead_assignment(spark, base_dir) -> DataFrame:
    return contracts.main_lead_assignment(_t(spark, base_dir), tie_breaker=True)


def eligible_leads(spark, base_dir) -> DataFrame:
    return contracts.eligible_leads(_t(spark, base_dir))


def expected_wac_pairs(spark, base_dir) -> DataFrame:
    return contracts.expected_wac_pairs(_t(spark, base_dir))


def expected_phs_pairs(spark, base_dir) -> DataFrame:
    return contracts.expected_phs_pairs(_t(spark, base_dir))


def missing_wac_contracts(spark, base_dir) -> DataFrame:
    return contracts.missing_wac_contracts(_t(spark, base_dir))


def missing_phs_contracts(spark, base_dir) -> DataFrame:
    return contracts.missing_phs_contracts(_t(spark, base_dir))


def wac_submission(spark, base_dir) -> DataFrame:
    return contracts.wac_submission(_t(spark, base_dir))


def phs_submission(spark, base_dir) -> DataFrame:
    return contracts.phs_submission(_t(spark, base_dir))


def adhoc_contracts(spark, base_dir) -> DataFrame:
    return contracts.adhoc_contracts(_t(spark, base_dir))


def adhoc_submission(spark, base_dir) -> DataFrame:
    return contracts.adhoc_submission(_t(spark, base_dir))


# Contracts that should not be held
def uncoded_holders(spark, base_dir) -> DataFrame:
    return exclusions.uncoded_holders(_t(spark, base_dir))


def termed_holders(spark, base_dir) -> DataFrame:
    return exclusions.termed_holders(_t(spark, base_dir), as_of=AS_OF)


def override_leads(spark, base_dir) -> DataFrame:
    return exclusions.override_leads(_t(spark, base_dir))


def c34_leads(spark, base_dir) -> DataFrame:
    return exclusions.c34_leads(_t(spark, base_dir))


def program_leads(spark, base_dir) -> DataFrame:
    return exclusions.program_leads(_t(spark, base_dir))


def program_violations(spark, base_dir) -> DataFrame:
    return exclusions.program_violations(_t(spark, base_dir))


def program_violation_summary(spark, base_dir) -> DataFrame:
    return exclusions.program_violation_summary(_t(spark, base_dir))


def listed_leads(spark, base_dir) -> DataFrame:
    return exclusions.listed_leads(_t(spark, base_dir))


def expansion_mismatch(spark, base_dir) -> DataFrame:
    return exclusions.expansion_mismatch(_t(spark, base_dir))


# Price lists
def price_lists(spark, base_dir) -> DataFrame:
    return prices.price_lists(_t(spark, base_dir))


def combined_prices(spark, base_dir) -> DataFrame:
    return prices.combined_prices(_t(spark, base_dir))


def priced_lead_check(spark, base_dir) -> DataFrame:
    return prices.priced_lead_check(_t(spark, base_dir))


# Roster
def extended_accounts(spark, base_dir) -> DataFrame:
    return roster.extended_accounts(_t(spark, base_dir))


def roster_accounts(spark, base_dir) -> DataFrame:
    return roster.roster_accounts(_t(spark, base_dir))


def vendor_codes(spark, base_dir) -> DataFrame:
    return roster.vendor_codes(_t(spark, base_dir))


def vendor_priority(spark, base_dir) -> DataFrame:
    return roster.vendor_priority(_t(spark, base_dir))


def member_roster(spark, base_dir) -> DataFrame:
    return roster.member_roster(_t(spark, base_dir))


def wac_roster(spark, base_dir) -> DataFrame:
    return roster.wac_roster(_t(spark, base_dir))


def wac_roster_gaps(spark, base_dir) -> DataFrame:
    return roster.wac_roster_gaps(_t(spark, base_dir))


def member_roster_gaps(spark, base_dir) -> DataFrame:
    return roster.member_roster_gaps(_t(spark, base_dir))


def termed_account_counts(spark, base_dir) -> DataFrame:
    return roster.termed_account_counts(_t(spark, base_dir), as_of=AS_OF)


def roster_totals(spark, base_dir) -> DataFrame:
    return roster.roster_totals(_t(spark, base_dir), as_of=AS_OF)


def compliance_report_refresh(spark, base_dir) -> DataFrame:
    return refresh.refresh_reports(spark, _t(spark, base_dir), scratch_dir(spark, "reports"), as_of=AS_OF)


# Reconciliation and marks
def layer_reconciliation(spark, base_dir) -> DataFrame:
    return reconcile.layer_reconciliation(_t(spark, base_dir))


def reconciliation_report(spark, base_dir) -> DataFrame:
    return reconcile.reconciliation_report(_t(spark, base_dir))


def fact_control_totals(spark, base_dir) -> DataFrame:
    return reconcile.fact_control_totals(_t(spark, base_dir))


def fact_key_reconciliation(spark, base_dir) -> DataFrame:
    return reconcile.fact_key_reconciliation(_t(spark, base_dir))


def dimension_key_reconciliation(spark, base_dir) -> DataFrame:
    return pipeline.dimension_key_reconciliation(_t(spark, base_dir))


def source_high_water(spark, base_dir) -> DataFrame:
    return reconcile.source_high_water(_t(spark, base_dir))


def fact_last_load_date(spark, base_dir) -> DataFrame:
    return reconcile.fact_last_load_date(_t(spark, base_dir))


def validity_marks(spark, base_dir) -> DataFrame:
    return pipeline.validity_marks(_t(spark, base_dir))


def fiscal_high_water(spark, base_dir) -> DataFrame:
    return reconcile.fiscal_high_water(_t(spark, base_dir))


# Account pipeline (batch form over the landing lines)
def snapshot_to_bronze(spark, base_dir) -> DataFrame:
    return pipeline.snapshot_to_bronze(_t(spark, base_dir))


def bronze_to_silver(spark, base_dir) -> DataFrame:
    return pipeline.bronze_to_silver(_t(spark, base_dir))


def silver_quarantine(spark, base_dir) -> DataFrame:
    return pipeline.silver_quarantine(_t(spark, base_dir))


def quality_summary(spark, base_dir) -> DataFrame:
    return pipeline.quality_summary(_t(spark, base_dir))


def silver_to_gold_upsert(spark, base_dir) -> DataFrame:
    return pipeline.silver_to_gold_upsert(_t(spark, base_dir))


def snapshot_change_rows(spark, base_dir) -> DataFrame:
    return pipeline.snapshot_change_rows(_t(spark, base_dir))


def account_history_scd2(spark, base_dir) -> DataFrame:
    return loads.load_account_dimension(spark, _t(spark, base_dir), scratch_dir(spark, "dimension"))


def run_sql_steps(spark, base_dir) -> DataFrame:
    return loads.account_activity_steps(spark, _t(spark, base_dir))


def load_audit_record(spark, base_dir) -> DataFrame:
    return loads.load_account_layers(spark, _t(spark, base_dir), scratch_dir(spark, "layers"))


# Linkage and hierarchy
def fuzzy_best_matches(spark, base_dir) -> DataFrame:
    return linkage.fuzzy_best_matches(_t(spark, base_dir))


def fuzzy_accepted_matches(spark, base_dir) -> DataFrame:
    return linkage.fuzzy_accepted_matches(_t(spark, base_dir))


def fuzzy_match_blocked(spark, base_dir) -> DataFrame:
    return linkage.fuzzy_match_blocked(_t(spark, base_dir))


def hierarchy_classification(spark, base_dir) -> DataFrame:
    return profit.hierarchy_classification(_t(spark, base_dir))


def hierarchy_reload(spark, base_dir) -> DataFrame:
    loaded, _ = profit.reload_hierarchy(spark, _t(spark, base_dir), scratch_dir(spark, "hierarchy"))
    return loaded


def segment_leaves(spark, base_dir) -> DataFrame:
    return profit.segment_leaves(_t(spark, base_dir))


def segment_profit_lines(spark, base_dir) -> DataFrame:
    return profit.segment_profit_lines(_t(spark, base_dir))


def profit_by_category(spark, base_dir) -> DataFrame:
    return profit.profit_by_category(_t(spark, base_dir))


# Forecasts, coverage and load health
def forecast_row_counts(spark, base_dir) -> DataFrame:
    return forecasts.forecast_row_counts(_t(spark, base_dir))


def forecast_accuracy(spark, base_dir) -> DataFrame:
    return forecasts.forecast_accuracy(_t(spark, base_dir))


def main_lead_master_updates(spark, base_dir) -> DataFrame:
    return contracts.store_main_leads(_t(spark, base_dir), scratch_dir(spark, "main_leads"), set_on=AS_OF, tie_breaker=True)


def contract_coverage(spark, base_dir) -> DataFrame:
    return contracts.contract_coverage(_t(spark, base_dir))


def load_health(spark, base_dir) -> DataFrame:
    return reconcile.load_health(_t(spark, base_dir))


# Changes over time, prices and names
def profit_by_account_history(spark, base_dir) -> DataFrame:
    return profit.profit_by_account_history(_t(spark, base_dir))


def profit_statement(spark, base_dir) -> DataFrame:
    return profit.profit_statement(_t(spark, base_dir))


def missing_contract_trend(spark, base_dir) -> DataFrame:
    return contracts.missing_contract_trend(_t(spark, base_dir))


def gold_master_differences(spark, base_dir) -> DataFrame:
    return pipeline.gold_master_differences(_t(spark, base_dir))


def account_prices(spark, base_dir) -> DataFrame:
    return prices.account_prices(_t(spark, base_dir), as_of=AS_OF)


def missing_contract_savings(spark, base_dir) -> DataFrame:
    return prices.missing_contract_savings(_t(spark, base_dir), as_of=AS_OF)


def partner_name_check(spark, base_dir) -> DataFrame:
    return linkage.partner_name_check(_t(spark, base_dir))


def entity_id_suggestions(spark, base_dir) -> DataFrame:
    return linkage.entity_id_suggestions(_t(spark, base_dir))
