"""Contracts that should not be held: uncoded or termed holders of partner
leads, override and class-C34 holdings, distributor programme violations, the
listed-lead eligibility check and expansion mismatches.

Where the output is DISTINCT and a joined table only tests existence, the join
is a semi join (it cannot change a distinct result, and it never multiplies the
holdings side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.codes import PHS_CLASSES, PROGRAMME_CLASSES, expansion_flag, is_active, yes_no_flag
from assay.operators.joins import semi
from assay.plans.contracts import held_contracts, held_lead_list, program_account_list

# Chains whose accounts are never reported as uncoded or termed holders.
HOLDER_EXCLUDED_CHAINS = ("147", "889", "989")
# Chains watched for override leads.
OVERRIDE_CHAINS = ("147", "586", "889")
DISTRIBUTOR_LEAD_TYPES = ("ONE", "NET", "MCK", "MUL")
INDIVIDUAL_PROGRAMME_LEADS = ("610747", "631047")
# Group 0230 is excused these lead names; group 0508 is exempt altogether.
EXCUSED_GROUP = "0230"
EXEMPT_GROUP = "0508"
EXCUSED_LEAD_NAMES = ("NWN PREMIER LEAD", "NWN MARSHFIELD", "MULTISOURCE PREMIER", "HSNA74 MS", "HSNA74 NWN")
# Lead type ids group 0230 is excused from in the listed-lead check.
EXCUSED_LEAD_TYPE_IDS = ("40341", "40449")
# Default include list of the listed-lead check is the decimal texts 1..600; the deny list wins.
LISTED_ALLOW_MAX = 600
LISTED_DENY = ("7", "77", "125", "293", "452", "526")


def _partner_held(t) -> DataFrame:
    """Held contracts of a programme-partner lead (lead lookup's apexus is yes)."""
    partner = t.leads.where(F.upper(F.col("apexus")) == "YES").select(F.col("lead").alias("cntrct_lead_id"))
    held = t.derived("held_contracts", held_contracts)
    listed = held_lead_list(t, held).select("cntrct_lead_id")
    return semi(semi(held, partner, "cntrct_lead_id"), listed, "cntrct_lead_id").select("cust_acct_id")


def _partner_holders(t) -> DataFrame:
    a = t.accounts.where(F.col("acct_classification").isin(list(PHS_CLASSES))
                         & ~F.col("cust_chn_id").isin(list(HOLDER_EXCLUDED_CHAINS)) & is_active())
    a = semi(a, t.derived("program_account_list", program_account_list).select("cust_acct_id"), "cust_acct_id")
    return semi(a, _partner_held(t), "cust_acct_id")


def uncoded_holders(t) -> DataFrame:
    """PHS accounts not coded for the programme that still hold a partner lead, with tracker status."""
    a = _partner_holders(t).where(F.col("pvp_coding") == "N")
    tracker = t.ref_list("tracker").select(F.col("code").alias("__code"), F.col("detail").alias("dmem_submitted"))
    joined = a.join(tracker, a["cust_acct_id"] == tracker["__code"], "left")
    return joined.select("cust_acct_id", "cust_acct_name", "dmem_submitted", "acct_classification", "pvp_coding",
                         yes_no_flag("pvp_participation_flag").alias("pvp_flag"), "phs_340b_id", "cust_chn_id",
                         F.col("national_grp_cd").alias("natl_group"), F.col("national_subgrp_cd").alias("sub_group"),
                         "sales_curmth", "hrsa_start_date", "hrsa_term_date").distinct()


def termed_holders(t, as_of: dt.date | None = None) -> DataFrame:
    """PHS accounts whose registration term date has passed that still hold a partner lead."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    a = _partner_holders(t).where(F.col("hrsa_term_date") < day)
    return a.select("cust_acct_id", "cust_acct_name", "phs_340b_id", "cust_chn_id",
                    F.col("national_grp_cd").alias("natl_group"), F.col("national_subgrp_cd").alias("sub_group"),
                    "sales_curmth", "hrsa_start_date", "hrsa_term_date").distinct()


def override_leads(t) -> DataFrame:
    """Held override-list leads of active accounts in the watched chains."""
    overrides = t.ref_list("override_lead").select(F.col("code").alias("cntrct_lead_id"))
    held = t.derived("held_contracts", held_contracts)
    names = held_lead_list(t, held).select("cntrct_lead_id", "cntrct_lead_name")
    master = t.accounts.where(is_active() & F.col("cust_chn_id").isin(list(OVERRIDE_CHAINS))) \
        .select("cust_acct_id", "cust_acct_name", "status", "cust_chn_id")
    joined = overrides.join(held.select("cust_acct_id", "cntrct_lead_id"), "cntrct_lead_id") \
        .join(master, "cust_acct_id").join(names, "cntrct_lead_id", "left")
    return joined.select("cust_acct_id", "cust_acct_name", "cntrct_lead_id", "cntrct_lead_name", "status",
                         "cust_chn_id").distinct()


def c34_leads(t) -> DataFrame:
    """Live C34 accounts holding any looked-up lead; every held row times every lead row."""
    master = t.accounts.where((F.col("mnc") == "C34") & (F.col("cust_chn_id") != "989") & is_active()) \
        .select("cust_acct_id", "cust_acct_name", "mnc")
    leads = t.leads.select(F.col("lead").alias("cntrct_lead_id"))
    held = t.derived("held_contracts", held_contracts).select("cust_acct_id", "cntrct_lead_id")
    joined = master.join(held, "cust_acct_id").join(leads, "cntrct_lead_id")
    return joined.select("cust_acct_id", "cust_acct_name", "cntrct_lead_id", "mnc")


def program_leads(t) -> DataFrame:
    """Distinct distributor-programme holdings of active accounts, plus the individual programme leads."""
    held = t.derived("held_contracts", held_contracts)
    names = held_lead_list(t, held)
    master = t.accounts.where(is_active()).select("cust_acct_id", "cust_acct_name", "sales_curmth",
                                                  "acct_classification", "national_grp_cd", "cust_chn_id",
                                                  "pvp_participation_flag")
    joined = held.select("cust_acct_id", "cntrct_lead_id", "prty_cont").join(master, "cust_acct_id") \
        .join(names, "cntrct_lead_id")
    lead_type = F.col("cntrct_lead_type")
    distributor = (F.col("acct_classification").isin(list(PHS_CLASSES)) & (F.col("cust_chn_id") != "989")
                   & lead_type.isin(list(DISTRIBUTOR_LEAD_TYPES)))
    individual = F.col("cntrct_lead_id").isin(list(INDIVIDUAL_PROGRAMME_LEADS)) & (lead_type == "IND")
    return joined.where(distributor | individual).select(
        "cust_acct_id", "cust_acct_name", "sales_curmth", F.col("acct_classification").alias("acct_class"),
        F.col("national_grp_cd").alias("natl_grp"), F.col("cust_chn_id").alias("chain"),
        F.col("pvp_participation_flag").alias("pvp_flag"), F.col("cntrct_lead_id").alias("lead"),
        "cntrct_lead_name", "prty_cont", "cntrct_lead_type").distinct()


def program_violations(t) -> DataFrame:
    """Programme-lead holdings of PHS accounts outside the exempt groups, with ineligibility comments."""
    rows = program_leads(t)
    comments = t.ref_list("ineligible_lead").select(F.col("code").alias("__code"), F.col("detail").alias("comments"))
    joined = rows.join(comments, rows["lead"] == comments["__code"], "left")
    name = F.col("cntrct_lead_name")
    flu99 = (F.substring(F.upper(name), 1, 3) == "FLU") & F.coalesce(F.col("prty_cont") == "99", F.lit(False))
    group = F.col("natl_grp")
    excused_group_arm = ((group == EXCUSED_GROUP) & ~F.upper(name).isin(list(EXCUSED_LEAD_NAMES))
                         & ~name.contains("NBOR") & ~flu99)
    other_group_arm = ~group.isin(EXCUSED_GROUP, EXEMPT_GROUP) & ~flu99
    kept = joined.where(F.col("acct_class").isin(list(PHS_CLASSES)) & (excused_group_arm | other_group_arm))
    return kept.select(F.col("cust_acct_id").alias("account"), "cust_acct_name", "sales_curmth", "acct_class",
                       "natl_grp", "chain", "lead", F.col("cntrct_lead_name").alias("lead_name"), "comments",
                       F.col("cntrct_lead_type").alias("type"))


def program_violation_summary(t) -> DataFrame:
    """Violating account rows per programme lead (null groups together)."""
    return program_violations(t).groupBy("lead", "lead_name") \
        .agg(F.count(F.col("account")).alias("count_of_account"))


def listed_leads(t, allow: list[str] | None = None, deny=LISTED_DENY) -> DataFrame:
    """Eligibility rows of registered ordering accounts whose lead type id is allowed and not denied."""
    allow = allow if allow is not None else [str(i) for i in range(1, LISTED_ALLOW_MAX + 1)]
    a = t.accounts
    master = a.where(F.col("acct_classification").isin(list(PROGRAMME_CLASSES))
                     & ~F.col("acct_chn_id").isin("000", "989") & (F.col("active_cust_ind") == "A")
                     & F.col("phs_340b_id").isNotNull() & ~F.col("phs_340b_id").startswith("000")
                     & F.col("national_grp_cd").isNotNull()) \
        .select("cust_acct_id", "cust_acct_name", "phs_340b_id", "acct_classification", "national_grp_cd",
                "acct_chn_id")
    tp = F.col("lead_tp_id")
    leads = t.leads.where(tp.isin(list(allow)) & ~tp.isin(list(deny))) \
        .select(F.col("lead_unformatted").alias("cntrct_lead_id"), "lead_tp_id", "lead_name", "lead_type",
                "lst_updt_dt")
    joined = t.holdings.select("cust_acct_id", "cntrct_lead_id").join(master, "cust_acct_id") \
        .join(leads, "cntrct_lead_id")
    group = F.col("national_grp_cd")
    group_ok = (group != EXCUSED_GROUP) | ((group == EXCUSED_GROUP) & ~tp.isin(list(EXCUSED_LEAD_TYPE_IDS)))
    return joined.where(group_ok).select(
        "cust_acct_id", "cust_acct_name", "phs_340b_id", F.col("acct_classification").alias("acct_class"),
        F.col("national_grp_cd").alias("natl_grp_cd"), "acct_chn_id", F.col("lead_tp_id").alias("lead_id"),
        "lead_name", "lead_type", "lst_updt_dt")


def expansion_mismatch(t) -> DataFrame:
    """Held leads whose expansion flag contradicts the account's expansion-entity status."""
    master = t.accounts.select("cust_acct_id", "cust_acct_name", "phs_340b_id", "acct_classification", "status",
                               expansion_flag().alias("expansion_account"))
    leads = t.leads.select(F.col("lead").alias("cntrct_lead_id"), F.col("lead").alias("__lead"),
                           F.col("lead_name").alias("__lead_name"), F.col("expansion").alias("expansion_lead"),
                           "apexus")
    held = t.derived("held_contracts", held_contracts).select("cust_acct_id", "cntrct_lead_id")
    joined = held.join(master, "cust_acct_id").join(leads, "cntrct_lead_id")
    lead_exp, acct_exp = F.col("expansion_lead"), F.col("expansion_account")
    arm_lead_no = ((lead_exp == "N") & (acct_exp == "Y") & F.col("acct_classification").isin(list(PHS_CLASSES))
                   & (F.upper(F.col("apexus")) == "NO") & is_active())
    arm_lead_yes = (lead_exp == "Y") & (acct_exp == "N")
    return joined.where(arm_lead_no | arm_lead_yes).select(
        "cust_acct_id", "cust_acct_name", F.col("__lead").alias("lead"), F.col("__lead_name").alias("lead_name"),
        "phs_340b_id", "expansion_lead", "expansion_account")
