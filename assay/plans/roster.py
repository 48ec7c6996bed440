"""Programme membership roster: extended accounts, vendor codes and their
priority, the PHS and WAC rosters, accounts possibly missing from them, and the
month-to-date termination counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.codes import PHS_CLASSES, WAC_CLASS, yes_no_flag
from assay.functions.text import month_start, zero_fill
from assay.operators.joins import anti, unmatched_or_null
from assay.plans.audits import non_ordering_accounts, non_ordering_codes

SLOTS = [f"promo_{i}" for i in range(1, 7)]
CUSTOMER_WIDTH = 6
# Chains and groups excluded from the membership roster.
MEMBER_EXCLUDED_CHAINS = ("000", "770")
REMOVED_CHAIN = "585"
REMOVED_GROUPS = ("0497", "0499")
# Distribution centres whose accounts are never reported as missing.
EXCLUDED_CENTRES = ("8589", "8199")
WAC_GAP_EXCLUDED_CHAINS = ("989", "060")
MEMBER_GAP_EXCLUDED_CHAINS = ("314", "585", "989", "060", "770")
# Vendor swap rules: a primary M2 yields to any secondary, then a secondary CA moves first.
YIELDING_PRIMARY = "M2"
PREFERRED_SECONDARY = "CA"


def extended_accounts(t) -> DataFrame:
    """Customer numbers extended to the partner programme, zero-filled to six characters."""
    codes = t.ref_list("extended").where(F.col("code").isNotNull() & (F.col("code") != ""))
    return codes.select(zero_fill("code", CUSTOMER_WIDTH).alias("customer"))


def roster_accounts(t) -> DataFrame:
    """Accounts prepared for the roster: unknown entity ids blanked, vendor slots cut to two characters."""
    a = t.accounts
    id_340b = F.when(F.col("phs_340b_id").startswith("0000"), F.lit("")).otherwise(F.col("phs_340b_id"))
    return a.select("cust_acct_id", "cust_acct_name", id_340b.alias("id_340b"), "cust_chn_id", "national_grp_cd",
                    "bus_typ_cd", "acct_classification", "home_dc_id",
                    *[F.coalesce(F.substring(F.col(s), 1, 2), F.lit("")).alias(s) for s in SLOTS])


def vendor_codes(t) -> DataFrame:
    """Recognised vendor codes per account in slot order: primary, secondary, other ('' if absent)."""
    known = t.ref_list("vendor_code").select(F.col("code").alias("__code")).distinct()
    slots = roster_accounts(t).select(
        "cust_acct_id", F.posexplode(F.array(*[F.col(s) for s in SLOTS])).alias("__pos", "__code"))
    recognised = slots.join(known, "__code", "left_semi")
    ordered = recognised.groupBy("cust_acct_id").agg(
        F.sort_array(F.collect_list(F.struct("__pos", "__code"))).alias("__codes"))
    pick = lambda i: F.coalesce(F.get(F.col("__codes"), i).getField("__code"), F.lit(""))
    return ordered.select("cust_acct_id", pick(0).alias("primary_vendor"), pick(1).alias("secondary_vendor"),
                          pick(2).alias("other_vendors"))


def vendor_priority(t) -> DataFrame:
    """Vendor order after the two priority swaps."""
    v = vendor_codes(t)
    swap1 = (F.col("primary_vendor") == YIELDING_PRIMARY) & (F.col("secondary_vendor") != "")
    step1 = v.select("cust_acct_id",
                     F.when(swap1, F.col("secondary_vendor")).otherwise(F.col("primary_vendor")).alias("p"),
                     F.when(swap1, F.col("primary_vendor")).otherwise(F.col("secondary_vendor")).alias("s"),
                     "other_vendors")
    swap2 = F.col("s") == PREFERRED_SECONDARY
    return step1.select("cust_acct_id", F.when(swap2, F.col("s")).otherwise(F.col("p")).alias("third_party_vendor"),
                        F.when(swap2, F.col("p")).otherwise(F.col("s")).alias("secondary_vendor"), "other_vendors")


def _member_names(t) -> DataFrame:
    return t.entity_registry.select(F.col("entity_id").alias("__entity_id"),
                                    F.col("entity_name").alias("pvp_member_name"))


def _with_member_name(df: DataFrame, t) -> DataFrame:
    names = _member_names(t)
    return df.join(names, F.trim(df["id_340b"]) == names["__entity_id"], "left").drop("__entity_id")


def member_roster(t) -> DataFrame:
    """The PHS membership roster with vendors, pharmacy type, extension status and member name."""
    r = roster_accounts(t)
    chain, group = F.col("cust_chn_id"), F.col("national_grp_cd")
    removed = (chain == REMOVED_CHAIN) & group.between(*REMOVED_GROUPS)
    r = r.where(F.col("acct_classification").isin(list(PHS_CLASSES)) & ~chain.isin(list(MEMBER_EXCLUDED_CHAINS))
                & (F.col("bus_typ_cd") != "31") & ~removed)
    r = anti(r, non_ordering_codes(t), "cust_acct_id")
    flags = t.accounts.select("cust_acct_id", yes_no_flag("pvp_participation_flag").alias("__flag"))
    pharmacy = t.ref_list("pharmacy_type").select(F.col("code").alias("cust_acct_id"),
                                                  F.col("detail").alias("__pharmacy_type"))
    extended = extended_accounts(t).select(F.col("customer").alias("cust_acct_id"), F.lit(True).alias("__ext")) \
        .distinct()
    joined = r.join(flags, "cust_acct_id").join(vendor_priority(t), "cust_acct_id", "left") \
        .join(pharmacy, "cust_acct_id", "left").join(extended, "cust_acct_id", "left")
    joined = _with_member_name(joined, t)
    return joined.select(
        "cust_acct_id", F.col("cust_acct_name").alias("cust_name"), "pvp_member_name",
        F.when(F.col("__pharmacy_type") == "Contract", F.lit("Y")).otherwise(F.lit("N")).alias("contract_pharmacy"),
        "id_340b", F.col("__flag").alias("pvp_participation_flag"), F.col("cust_chn_id").alias("cust_chain_id"),
        F.col("national_grp_cd").alias("national_group_cd"), F.col("bus_typ_cd").alias("business_type_cd"),
        "third_party_vendor", "secondary_vendor", "other_vendors",
        F.col("acct_classification").alias("account_classification"),
        F.when(F.col("__ext"), F.lit("YES")).otherwise(F.lit("NO")).alias("extended_to_mpb_yn")).distinct()


def wac_roster(t) -> DataFrame:
    """The roster of active WAC accounts with vendors and member name."""
    r = roster_accounts(t)
    master = t.accounts.select("cust_acct_id", F.col("status").alias("__status"))
    joined = r.join(master, "cust_acct_id").where(
        (F.col("acct_classification") == WAC_CLASS) & (F.col("cust_chn_id") != "989") & (F.col("bus_typ_cd") != "31")
        & (F.col("__status") == "ACTIVE") & ~F.col("cust_acct_name").contains("TEMPLATE"))
    joined = anti(joined, non_ordering_codes(t), "cust_acct_id").join(vendor_priority(t), "cust_acct_id", "left")
    joined = _with_member_name(joined, t)
    return joined.select("cust_acct_id", F.col("cust_acct_name").alias("cust_name"), "pvp_member_name", "id_340b",
                         F.col("cust_chn_id").alias("cust_chain_id"),
                         F.col("national_grp_cd").alias("national_group_cd"), "third_party_vendor",
                         "secondary_vendor", "other_vendors").distinct()


GAP_COLUMNS = ["cust_acct_id", "cust_acct_name", "cust_chn_id", "acct_classification", "home_dc_id"]


def _drop_named(accounts: DataFrame, t, roster: DataFrame) -> DataFrame:
    """Drop accounts with a named non-ordering row or a named roster row (null names do not drop)."""
    kept = unmatched_or_null(accounts, non_ordering_accounts(t), "cust_acct_id", "cust_acct_id", "cust_acct_name")
    return unmatched_or_null(kept, roster, "cust_acct_id", "cust_acct_id", "cust_name")


def wac_roster_gaps(t) -> DataFrame:
    """Active accounts that may be missing from the WAC roster."""
    a = t.accounts.where((F.col("status") == "ACTIVE") & ~F.col("cust_chn_id").isin(list(WAC_GAP_EXCLUDED_CHAINS))
                         & ~F.col("home_dc_id").isin(list(EXCLUDED_CENTRES))).select(GAP_COLUMNS)
    return _drop_named(a, t, wac_roster(t)).select(GAP_COLUMNS)


def member_roster_gaps(t) -> DataFrame:
    """Active PHS-flagged accounts that may be missing from the membership roster."""
    flagged = (F.col("acct_name_phs") == "Y") | (F.col("leads_phs") == "Y")
    a = t.accounts.where(flagged & (F.col("status") == "ACTIVE")
                         & ~F.col("cust_chn_id").isin(list(MEMBER_GAP_EXCLUDED_CHAINS))
                         & ~F.col("home_dc_id").isin(list(EXCLUDED_CENTRES))).select(GAP_COLUMNS)
    return _drop_named(a, t, member_roster(t)).select(GAP_COLUMNS)


def termed_account_counts(t, as_of: dt.date | None = None) -> DataFrame:
    """Rows of inactive PHS accounts terminated last calendar month and this month (half-open months)."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    term = F.col("term_dt")
    a = t.accounts.where((F.col("active_cust_ind") == "I") & F.col("acct_classification").isin(list(PHS_CLASSES))
                         & (F.col("cust_chn_id") != "989"))
    previous = (term >= month_start(day, -1)) & (term < month_start(day, 0))
    current = (term >= month_start(day, 0)) & (term < month_start(day, 1))
    return a.agg(F.count_if(previous).alias("previous_month"), F.count_if(current).alias("current_month"))


def roster_totals(t, as_of: dt.date | None = None) -> DataFrame:
    """One row: both roster sizes and both termination counts.

    The one-row parts are stacked and folded with one aggregate rather than
    joined.
    """
    zero = F.lit(0).cast("bigint")
    phs = member_roster(t).select(F.lit(1).cast("bigint").alias("phs"), zero.alias("wac"),
                                  zero.alias("prev"), zero.alias("cur"))
    wac = wac_roster(t).select(zero.alias("phs"), F.lit(1).cast("bigint").alias("wac"),
                               zero.alias("prev"), zero.alias("cur"))
    termed = termed_account_counts(t, as_of).select(zero.alias("phs"), zero.alias("wac"),
                                                    F.col("previous_month").alias("prev"),
                                                    F.col("current_month").alias("cur"))
    stacked = phs.unionByName(wac).unionByName(termed)
    return stacked.agg(F.sum("phs").cast("bigint").alias("phs_count"), F.sum("wac").cast("bigint").alias("wac_count"),
                       F.sum("prev").cast("bigint").alias("termed_previous_month"),
                       F.sum("cur").cast("bigint").alias("termed_current_month"))
