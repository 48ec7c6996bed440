"""Account audit reports: classification, business type, delivery documents,
channels, entities spanning chains or groups, eligibility and coding.

Each report takes a ``Tables``-like source and returns a DataFrame; codes are
parameters with the programme's defaults.  The account master has one row per
account, so "one row per account" outputs are plain filters (no shuffle);
outputs the source defines as DISTINCT keep their ``distinct``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.codes import (PHS_CLASSES, PROGRAMME_CLASSES, WAC_CLASS, is_active,
                                   is_live, yes_no_flag)
from assay.operators.aggregates import conflicting_keys, duplicate_keys
from assay.operators.changes import merge_update, update_where
from assay.operators.joins import anti, flag_matches, semi

# Chains whose accounts carry the A34 name flag rules of the classification audit.
WATCHED_CHAINS = ("147", "586", "889")
# Business types: 31 and 44 are the two types a slash in the name may carry.
SLASH_TYPES = ("31", "44")
RETAIL_TYPE = "44"
# The one account exempt from the delivery-document audit.
DELIVERY_EXEMPT_ACCOUNT = "061971"
RITE_AID = "RITE AID"
# Chains excluded from the multi-group audit.
MULTI_GROUP_EXCLUDED_CHAINS = ("716", "989")
GROUP_ALIASES = {"0740": "0240"}
# Group whose coding updates are never applied.
CODING_EXEMPT_GROUP = "0100"


def non_ordering_codes(t) -> DataFrame:
    """Account ids on the uploaded non-ordering list."""
    return t.ref_list("non_ordering").select(F.col("code").alias("cust_acct_id"))


def non_ordering_accounts(t) -> DataFrame:
    """The non-ordering list, one row per list row, with name, chain and status where known."""
    accounts = t.accounts.select("cust_acct_id", "cust_acct_name", "cust_chn_id", "status")
    return non_ordering_codes(t).join(accounts, "cust_acct_id", "left") \
        .select("cust_acct_id", "cust_acct_name", "cust_chn_id", "status")


def misclassified_accounts(t, chains=WATCHED_CHAINS) -> DataFrame:
    """Active, ordering accounts whose class contradicts chain, A34 name flag or coding."""
    a = t.accounts
    chain_ok = F.col("cust_chn_id").isin(list(chains))
    cls = F.col("acct_classification")
    a34 = F.col("acct_name_a34")
    arm_not_phs = chain_ok & ~cls.isin(list(PHS_CLASSES)) & ~a34.contains("Y")
    arm_not_wac = chain_ok & (cls != F.lit(WAC_CLASS)) & a34.startswith("Y")
    arm_coded = ~cls.isin(list(PROGRAMME_CLASSES)) & (F.col("pvp_coding") == F.lit("Y"))
    kept = anti(a.where(is_active()), non_ordering_codes(t), "cust_acct_id") \
        .where(arm_not_phs | arm_not_wac | arm_coded)
    return kept.select("cust_acct_id", "cust_acct_name", "phs_340b_id", "cust_chn_id", "acct_classification",
                       "national_grp_cd", "status", "pvp_coding").distinct()


def business_type_exceptions(t) -> DataFrame:
    """Live programme accounts whose business type disagrees with a '/' in the name."""
    a = t.accounts
    slash = F.when(F.col("cust_acct_name").contains("/"), F.lit("Y")).otherwise(F.lit("N"))
    bus = F.col("bus_typ_cd")
    wrong = ((slash == "Y") & ~bus.isin(list(SLASH_TYPES))) | ((slash == "N") & (bus == F.lit(RETAIL_TYPE)))
    return a.where(is_live() & F.col("acct_classification").isin(list(PROGRAMME_CLASSES)) & wrong).select(
        "cust_acct_id", "cust_acct_name", "acct_classification", "phs_340b_id", "delivery_doc", "bus_typ_cd",
        F.col("pvp_participation_flag").alias("pvp_flag"), "cust_chn_id", "national_subgrp_cd", "sales_curmth")


def _live_phs(a: DataFrame) -> DataFrame:
    return a.where(is_live() & F.col("acct_classification").isin(list(PHS_CLASSES)))


DELIVERY_COLUMNS = ["cust_acct_id", "cust_acct_name", "cust_chn_id", "national_subgrp_cd", "bus_typ_cd",
                    "delivery_doc", "contract_pharmacy_retail"]


def delivery_document_exceptions(t) -> DataFrame:
    """Live PHS accounts whose delivery document is wrong for business type and retailer."""
    exceptions = t.ref_list("retail_exception").select(F.col("code").alias("contract_pharmacy_retail"))
    base = anti(_live_phs(t.accounts).where(F.col("cust_acct_id") != F.lit(DELIVERY_EXEMPT_ACCOUNT)),
                exceptions, "contract_pharmacy_retail")
    bus, doc = F.col("bus_typ_cd"), F.col("delivery_doc")
    retailer = F.upper(F.col("contract_pharmacy_retail"))
    arm_retail = (bus == RETAIL_TYPE) & (doc != "C") & (retailer != F.lit(RITE_AID))
    arm_other = ~bus.isin(list(SLASH_TYPES)) & doc.isin("C", "D")
    arm_rite_aid = (bus == RETAIL_TYPE) & (doc != "D") & (retailer == F.lit(RITE_AID))
    return base.where(arm_retail | arm_other | arm_rite_aid).select(DELIVERY_COLUMNS)


def retail_exception_list(t) -> DataFrame:
    """Copy of the retail-chain exception list, published beside the pays-bill report."""
    return t.ref_list("retail_exception").select("entry_id", F.col("code").alias("retail_chain"))


def pharmacy_pays_bill(t) -> DataFrame:
    """Live PHS retail accounts of an excepted chain whose contract pharmacy pays the bill."""
    exceptions = t.ref_list("retail_exception").select(F.col("code").alias("contract_pharmacy_retail"))
    a = _live_phs(t.accounts).where((F.col("bus_typ_cd") == RETAIL_TYPE)
                                    & F.col("delivery_doc").isin("A", "C", "D"))
    return a.join(exceptions, "contract_pharmacy_retail", "inner").select(DELIVERY_COLUMNS)


def channel_mismatch(t) -> DataFrame:
    """Active accounts whose distribution channel contradicts their class."""
    cls, chnl = F.col("acct_classification"), F.col("chnl_typ")
    wrong = ((cls == "001") & (chnl == "20")) | (cls.isin(list(PROGRAMME_CLASSES)) & (chnl == "30"))
    return t.accounts.where((F.col("active_cust_ind") == "A") & (F.col("acct_chn_id") != "000") & wrong) \
        .select("cust_acct_id", "cust_acct_name", "acct_chn_id", "chnl_typ", "acct_classification",
                "national_grp_cd")


def multi_chain_pairs(t, group: str = "0240") -> DataFrame:
    """Distinct (entity, chain) pairs of live PHS accounts in ``group``, with chains per entity."""
    a = t.accounts
    pairs = _live_phs(a).where(F.col("phs_340b_id").isNotNull() & (F.col("national_grp_cd") == group)) \
        .select("phs_340b_id", "cust_chn_id").distinct()
    counts = pairs.groupBy("phs_340b_id").agg(F.count(F.lit(1)).alias("chain_count"))
    return pairs.join(counts, "phs_340b_id")


def multi_chain_entities(t, group: str = "0240") -> DataFrame:
    """Every live account of entities whose live PHS accounts in ``group`` span several chains."""
    a = t.accounts
    scoped = _live_phs(a).where(F.col("phs_340b_id").isNotNull() & (F.col("national_grp_cd") == group))
    entities = conflicting_keys(scoped, "phs_340b_id", "cust_chn_id")
    return semi(a.where(is_live()), entities, "phs_340b_id").select(
        "phs_340b_id", "cust_acct_id", "cust_acct_name", "national_grp_cd", "cust_chn_id", "bus_typ_cd",
        "sales_curmth")


def _normalised_group(column: str = "national_grp_cd"):
    expr = F.col(column)
    for alias, target in GROUP_ALIASES.items():
        expr = F.when(F.col(column) == alias, F.lit(target)).otherwise(expr)
    return expr


def _multi_group_scope(a: DataFrame) -> DataFrame:
    return a.where((F.col("phs_340b_id") != "") & F.col("acct_classification").isin(list(PROGRAMME_CLASSES))
                   & is_active() & ~F.col("cust_chn_id").isin(list(MULTI_GROUP_EXCLUDED_CHAINS))) \
        .withColumn("__group", _normalised_group())


def multi_group_pairs(t) -> DataFrame:
    """Distinct (entity, normalised group) pairs with the number of groups per entity."""
    pairs = _multi_group_scope(t.accounts).where(F.col("__group").isNotNull()) \
        .select("phs_340b_id", F.col("__group").alias("national_grp_cd")).distinct()
    counts = pairs.groupBy("phs_340b_id").agg(F.count(F.lit(1)).alias("group_count"))
    return pairs.join(counts, "phs_340b_id")


def multi_group_entities(t) -> DataFrame:
    """Qualifying accounts of entities spanning several national groups (0740 reads as 0240)."""
    scoped = _multi_group_scope(t.accounts)
    entities = conflicting_keys(scoped, "phs_340b_id", "__group")
    return semi(scoped, entities, "phs_340b_id").select(
        "cust_acct_id", "cust_acct_name", "phs_340b_id", "cust_chn_id", "national_grp_cd", "national_subgrp_cd")


def generics_duplicate_ids(t) -> DataFrame:
    """Account ids that appear more than once in the uploaded generics list."""
    return duplicate_keys(t.ref_list("generics"), "code").withColumnRenamed("code", "cust_acct_id")


def duplicate_generics_accounts(t) -> DataFrame:
    """Coding of listed generics accounts, flagged 'Yes' when the id is listed twice."""
    listed = t.ref_list("generics").select(F.col("code").alias("cust_acct_id"))
    joined = listed.join(t.accounts, "cust_acct_id", "inner")
    flagged = flag_matches(joined, generics_duplicate_ids(t), "cust_acct_id", "cust_acct_id", "duplicate")
    return flagged.select("cust_acct_id", "acct_classification", "hrsa_term_date", "pvp_participation_flag",
                          "status", "pvp_coding", "duplicate").distinct()


def confirm_accounts(t) -> DataFrame:
    """Partner confirmation rows beside the matching master account (null when unmatched)."""
    partner = t.ref_list("partner_confirm").where(F.col("code").isNotNull()).select(
        F.col("code").alias("ship_to_acct_no"), F.col("detail").alias("entity_name"),
        F.col("sub_code").alias("partner_340b_id"))
    master = t.accounts.select("cust_acct_id", "cust_acct_name", "status")
    joined = partner.join(master, partner["ship_to_acct_no"] == master["cust_acct_id"], "left")
    return joined.select("ship_to_acct_no", "entity_name", "partner_340b_id", "cust_acct_id", "cust_acct_name",
                         "status").distinct()


def termed_entities(t, as_of: dt.date | None = None) -> DataFrame:
    """Live programme accounts whose registration term date is set and differs from ``as_of``."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    a = t.accounts.where(F.col("phs_340b_id").isNotNull() & (F.col("hrsa_term_date") != day)
                         & F.col("acct_classification").isin(list(PROGRAMME_CLASSES)) & is_live())
    return a.select("cust_acct_id", "cust_acct_name", "phs_340b_id", "hrsa_term_date", "sales_curmth")


def wac_eligibility(t) -> DataFrame:
    """Live ordering WAC accounts labelled PHS when the two name flags read 'NY', else WAC."""
    a = anti(t.accounts.where(is_live() & (F.col("acct_classification") == WAC_CLASS)), non_ordering_codes(t),
             "cust_acct_id")
    label = F.when(F.concat(F.col("acct_name_a34"), F.col("acct_name_phs")) == "NY", F.lit("PHS")) \
        .otherwise(F.lit("WAC"))
    return a.select("cust_acct_id", "cust_acct_name", "mnc", "entity_type", "phs_340b_id", "cust_chn_id",
                    "national_subgrp_cd", F.col("pvp_participation_flag").alias("pvp_flag"),
                    label.alias("acct_type"), "hrsa_start_date", "hrsa_term_date", "status",
                    "national_grp_cd").distinct()


def phs_eligibility(t) -> DataFrame:
    """Live PHS accounts whose participation flag and coding disagree ('NY' or 'YN')."""
    combine = F.concat(F.col("pvp_participation_flag"), F.col("pvp_coding"))
    a = _live_phs(t.accounts).where(combine.isin("NY", "YN") & (F.col("bus_typ_cd") != "31"))
    return a.select("cust_acct_id", "cust_acct_name", "phs_340b_id", F.col("cust_chn_id").alias("chain"),
                    combine.alias("combine"), F.col("pvp_participation_flag").alias("pvp_flag"), "pvp_coding",
                    F.col("hrsa_start_date").alias("hrsa_start"), F.col("hrsa_term_date").alias("hrsa_term"))


def completed_coding_lookup(t) -> DataFrame:
    """The programme-coding lookup with blank codes completed as chain + sub-group, enabled."""
    lookup = t.ref_list("pvp_coding").select(
        F.col("entry_id"), F.col("code").alias("chain"), F.col("sub_code").alias("sub_group"),
        F.col("detail").alias("coding"), F.col("flag").alias("enabled"))
    blank = F.col("coding").isNull() | (F.col("coding") == "")
    return update_where(lookup, blank, {"coding": F.concat(F.col("chain"), F.col("sub_group")),
                                        "enabled": F.lit("Y")})


def coding_updates(t) -> DataFrame:
    """Accounts whose programme code matches an enabled code and are not yet coded 'Y'."""
    enabled = completed_coding_lookup(t).where(F.col("enabled") == "Y") \
        .select(F.col("coding").alias("pvp_code")).distinct()
    a = t.accounts.where((F.col("pvp_coding") != "Y") & (F.col("national_grp_cd") != CODING_EXEMPT_GROUP))
    return semi(a, enabled, "pvp_code").select(
        "cust_acct_id", "pvp_code", F.col("pvp_coding").alias("old_pvp_coding"),
        F.lit("Y").alias("new_pvp_coding"))


def apply_programme_coding(t) -> DataFrame:
    """One row per account the coding step updates (its old and new coding)."""
    return coding_updates(t)


def coded_accounts(t) -> DataFrame:
    """The account master with the coding step applied (same rows, updated ``pvp_coding``)."""
    updates = coding_updates(t).select("cust_acct_id", F.col("new_pvp_coding").alias("pvp_coding"))
    return merge_update(t.accounts, updates, ["cust_acct_id"], {"pvp_coding": "pvp_coding"})


def coding_audit(t) -> DataFrame:
    """Live PHS registered accounts whose participation flag and coding disagree after coding."""
    a = coded_accounts(t)
    flag = yes_no_flag("pvp_participation_flag")
    kept = _live_phs(a).where(F.col("phs_340b_id").isNotNull() & (flag != F.col("pvp_coding")))
    return kept.select("cust_acct_id", "cust_acct_name", "phs_340b_id", flag.alias("pvp_flag"), "pvp_code",
                       "pvp_coding", "cust_chn_id", "national_subgrp_cd",
                       F.col("hrsa_start_date").alias("hrsa_start"), "hrsa_term_date")


def activated_accounts(t) -> DataFrame:
    """Live programme accounts whose active status was updated, newest first."""
    a = t.accounts.where(F.col("acct_classification").isin(list(PROGRAMME_CLASSES)) & is_live()
                         & F.col("update_activestatus").isNotNull())
    return a.select("cust_acct_id", "cust_acct_name", F.col("acct_classification").alias("acct_class"), "status",
                    F.col("update_activestatus").alias("active_status_update"), "sales_curmth") \
        .orderBy(F.col("active_status_update").desc(), F.col("cust_acct_id"))


def unknown_entities(t) -> DataFrame:
    """Live accounts with an updated entity id the public register does not know."""
    registry = t.entity_registry.select(F.col("entity_id").alias("phs_340b_id"))
    a = t.accounts.where(F.col("phs_340b_id").isNotNull() & F.col("update_340bid").isNotNull() & is_live())
    return anti(a, registry, "phs_340b_id").select("cust_acct_id", "cust_acct_name", "phs_340b_id",
                                                   "update_340bid")

