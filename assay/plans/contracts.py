"""Contract membership: which contracts accounts hold, which they should hold,
which are missing, and the submission files that add the missing ones.

Holdings are the largest input.  They are joined to the account master after
the master has been filtered, and to the lead lookup, which adaptive execution
broadcasts once it has measured it; one lead carries about a tenth of all
holdings, and a broadcast (or skew-split) join keeps that lead from becoming
one task.  Expected pairs are a product of accounts with eligible leads by
definition; they are built as equi-joins on the flag values, with the small
lead side broadcast only after its size is checked.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.codes import (PHS_CLASSES, PROGRAMME_CLASSES, WAC_CLASS, expansion_flag, is_active, is_live,
                                   participation_flag)
from assay.functions.text import OPEN_END, utc_day_text
from assay.operators.changes import DuplicateSourceError, merge_update, one_row_per_key
from assay.operators.joins import anti, join_low_cardinality, semi
from assay.sources.versions import current_version, read_version, write_version

# The two leads that make a contract an account's main lead.
MAIN_LEADS = ("178018", "181126")
# Lead excluded from both programmes' eligible lists.
EXCLUDED_LEAD = "293388"
# Entity types whose A34-named WAC accounts should hold the WAC leads.
WAC_ENTITY_TYPES = ("CAN", "DSH", "PED")
HELD_CHANNEL = "20"
PHS_NAMED_CHANNEL = "50"

HELD_COLUMNS = ["cust_acct_id", "cntrct_lead_id", "lead_name", "lead_type", "prty_cont", "markup_cont",
                "cont_prefd"]


def _held_rows(t, *extra: str) -> DataFrame:
    """Eligibility rows of ordering accounts joined to account and lead attributes.

    Every match is a row (repeated holdings or lead ids multiply).  Accounts
    with a known class outside the programme classes are removed before the
    join, so the large side is joined once.
    """
    a = t.accounts
    bad_class = a.where(F.col("acct_classification").isNotNull()
                        & ~F.col("acct_classification").isin(list(PROGRAMME_CLASSES))).select("cust_acct_id")
    name = F.col("cust_acct_name")
    eligible = a.where((F.col("active_cust_ind") == "A") & (F.col("cust_chn_id") != "989")
                       & ((F.col("chnl_typ") == HELD_CHANNEL)
                          | ((F.col("chnl_typ") == PHS_NAMED_CHANNEL) & name.endswith("PHS")))) \
        .select("cust_acct_id")
    eligible = anti(eligible, bad_class, "cust_acct_id")
    leads = t.leads.select(F.col("lead_unformatted").alias("cntrct_lead_id"), "lead_name", "lead_type")
    held = t.holdings.select("cust_acct_id", "cntrct_lead_id", "prty_cont", "markup_cont", "cont_prefd", *extra)
    return held.join(eligible, "cust_acct_id").join(leads, "cntrct_lead_id")


def held_contracts(t) -> DataFrame:
    """The contracts that eligible ordering accounts hold, one row per match."""
    return _held_rows(t).select(HELD_COLUMNS)


def held_lead_list(t, held: DataFrame | None = None) -> DataFrame:
    """Distinct (lead id, name, type) among held contracts with a lead id."""
    held = held if held is not None else t.derived("held_contracts", held_contracts)
    return held.where(F.col("cntrct_lead_id").isNotNull()).select(
        "cntrct_lead_id", F.col("lead_name").alias("cntrct_lead_name"),
        F.col("lead_type").alias("cntrct_lead_type")).distinct()


def program_account_list(t) -> DataFrame:
    """Live programme accounts with their entity type's expansion label (one row per match)."""
    expansion = t.ref_list("entity_expansion").select(F.col("code").alias("entity_type"),
                                                      F.col("detail").alias("expansion_entity"))
    a = t.accounts.where(is_live() & F.col("acct_classification").isin(list(PROGRAMME_CLASSES)))
    return a.join(expansion, "entity_type").select("cust_acct_id", "cust_acct_name", "cust_chn_id", "entity_type",
                                                   "expansion_entity", "acct_classification")


def main_lead_assignment(t, tie_breaker: bool = False) -> DataFrame:
    """Each programme account's main lead, one row per account.

    An account holding both main leads would give the master update two
    sources: with ``tie_breaker`` the smaller lead id wins, otherwise the job
    fails.
    """
    pairs = t.derived("held_contracts", held_contracts).where(F.col("cntrct_lead_id").isin(list(MAIN_LEADS))) \
        .select("cust_acct_id", F.col("cntrct_lead_id").alias("main_lead")).distinct()
    programme = t.derived("program_account_list", program_account_list).select("cust_acct_id")
    pairs = semi(pairs, programme, "cust_acct_id")
    if not tie_breaker:
        return one_row_per_key(pairs, ["cust_acct_id"], None, fail_on_duplicates=True)
    return pairs.groupBy("cust_acct_id").agg(F.min("main_lead").alias("main_lead"))


def accounts_with_main_lead(t, tie_breaker: bool = False) -> DataFrame:
    """The account master with ``main_lead`` set where it was null or different."""
    a = t.accounts
    if "main_lead" not in a.columns:
        a = a.withColumn("main_lead", F.lit(None).cast("string"))
    updates = main_lead_assignment(t, tie_breaker)
    return merge_update(a, updates, ["cust_acct_id"], {"main_lead": "main_lead"},
                        cond=~F.col("main_lead").eqNullSafe(F.col("__src_main_lead")))


def eligible_leads(t, excluded_lead: str = EXCLUDED_LEAD) -> DataFrame:
    """Distinct leads eligible for each programme (column exactly 'Yes')."""
    leads = t.leads.where(F.col("lead") != excluded_lead)
    cols = ["lead", "lead_name", "pvp_flag", "expansion"]
    wac = leads.where(F.col("wac") == "Yes").select(F.lit("WAC").alias("program"), *cols)
    phs = leads.where(F.col("phs") == "Yes").select(F.lit("PHS").alias("program"), *cols)
    return wac.unionByName(phs).distinct()


def _lead_pairs(t, program: str) -> DataFrame:
    """Eligible rows A joined to eligible rows B of the same lead (the source joins the list twice)."""
    rows = t.derived("eligible_leads", eligible_leads).where(F.col("program") == program)
    a = rows.select(F.col("lead").alias("lead"), F.col("lead_name").alias("lead_name"))
    b = rows.select(F.col("lead").alias("__b_lead"), F.col("pvp_flag").alias("__b_pvp_flag"),
                    F.col("expansion").alias("__b_expansion"))
    return a.join(b, a["lead"] == b["__b_lead"]).drop("__b_lead")


def _wac_accounts(t, accept_true: bool = True) -> DataFrame:
    """Accounts that the WAC programme expects to hold its leads."""
    flags = [F.col("pvp_participation_flag") == "Y"]
    if accept_true:
        flags.append(F.upper(F.col("pvp_participation_flag")) == "TRUE")
    flag_ok = flags[0] if len(flags) == 1 else flags[0] | flags[1]
    return t.accounts.where(flag_ok & F.col("entity_type").isin(list(WAC_ENTITY_TYPES))
                            & is_live() & (F.col("acct_classification") == WAC_CLASS)
                            & F.col("cust_acct_name").contains("A34")) \
        .select("cust_acct_id", "entity_type", participation_flag().alias("__flag"))


def _phs_accounts(t) -> DataFrame:
    """Accounts that the PHS programme expects to hold its leads."""
    return t.accounts.where(is_live() & F.col("acct_classification").isin(list(PHS_CLASSES))) \
        .select("cust_acct_id", "entity_type", expansion_flag().alias("__exp"), participation_flag().alias("__flag"))


def expected_wac_pairs(t, accept_true: bool = True) -> DataFrame:
    """Account-lead pairs WAC programme accounts should hold."""
    pairs = join_low_cardinality(_wac_accounts(t, accept_true), _lead_pairs(t, "WAC"), [("__flag", "__b_pvp_flag")])
    return pairs.select("cust_acct_id", "lead", "lead_name", "entity_type")


def _tagged(df: DataFrame, prefix: str, by_kind: dict[str, str]) -> DataFrame:
    """One row per (kind, value) of ``df``'s row: ``<prefix>kind`` and ``<prefix>value`` columns."""
    tags = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
                               for kind, column in by_kind.items()])).alias("__tag")
    return df.select("*", tags).select(*df.columns, F.col("__tag.kind").alias(f"{prefix}kind"),
                                      F.col("__tag.value").alias(f"{prefix}value"))


def expected_phs_pairs(t, details: DataFrame | None = None) -> DataFrame:
    """Account-lead pairs PHS accounts should hold: expansion status or flag matches the lead.

    The OR condition becomes one equi-join on a tagged key: each account and
    each lead row carries its expansion value (tag ``e``) and its flag value
    (tag ``f``); a flag match counts only when the expansion values do not
    also match, so no pair is produced twice.

    ``details`` has further account columns, joined by ``cust_acct_id`` before
    the pairs are made.  There are far more pairs than accounts, so a join
    after that would shuffle much more.
    """
    accounts = _phs_accounts(t)
    if details is not None:
        accounts = accounts.join(details, "cust_acct_id")
    accounts = _tagged(accounts, "__", {"e": "__exp", "f": "__flag"})
    leads = _tagged(_lead_pairs(t, "PHS"), "__b_", {"e": "__b_expansion", "f": "__b_pvp_flag"})
    residual = (F.col("__kind") == F.lit("e")) | ~F.coalesce(F.col("__exp") == F.col("__b_expansion"), F.lit(False))
    pairs = join_low_cardinality(accounts, leads, [("__kind", "__b_kind"), ("__value", "__b_value")],
                                 residual=residual)
    more = [c for c in details.columns if c != "cust_acct_id"] if details is not None else []
    return pairs.select("cust_acct_id", "lead", "lead_name", F.col("__exp").alias("expansion_entity"), "entity_type", *more)


def _with_held(accounts: DataFrame, t) -> DataFrame:
    """Accounts with the leads of their held contracts in ``__held``, null if there are none.

    Such a list is never longer than the lead lookup.  It lets each expected
    pair be tested where it is made, without a shuffle of the pairs.
    """
    held = t.derived("held_contracts", held_contracts).groupBy("cust_acct_id").agg(F.collect_set("cntrct_lead_id").alias("__held"))
    return accounts.join(held, "cust_acct_id", "left")


def _not_held() -> Column:
    return ~F.coalesce(F.array_contains("__held", F.col("lead")), F.lit(False))


def _traits(program: str, expansion: str, flag: str) -> Column:
    """What an account and a lead may have in common, as text: the flag and, for PHS, the expansion status."""
    parts = [F.concat(F.lit("flag "), F.col(flag))]
    if program == "PHS":
        parts.append(F.concat(F.lit("expansion "), F.col(expansion)))
    return F.array_compact(F.array(*parts))


def account_kinds(t, program: str) -> DataFrame:
    """Each account of a programme once, with the sorted traits (``kind``) that decide which leads it should hold."""
    accounts = _wac_accounts(t).withColumn("__exp", F.lit(None).cast("string")) if program == "WAC" else _phs_accounts(t)
    return accounts.select("cust_acct_id", F.explode(_traits(program, "__exp", "__flag")).alias("trait")) \
        .groupBy("cust_acct_id").agg(F.sort_array(F.collect_set("trait")).alias("kind"))


def leads_by_kind(t, program: str, kinds: DataFrame) -> DataFrame:
    """The leads that accounts of each kind should hold, each once.

    Accounts are of few kinds, so this is a small table, and the expected
    pairs are all accounts joined to it by kind.
    """
    leads = t.derived("eligible_leads", eligible_leads).where(F.col("program") == program) \
        .select("lead", F.explode(_traits(program, "expansion", "pvp_flag")).alias("trait")).distinct()
    return kinds.select("kind").distinct().select("kind", F.explode("kind").alias("trait")).join(leads, "trait") \
        .select("kind", "lead").distinct()


def missing_pairs(t, program: str, accounts: DataFrame, leads: DataFrame | None = None) -> DataFrame:
    """A programme's expected pairs that aren't held, as distinct rows of account and lead columns.

    Repeats are taken out of the accounts and the leads before these are
    paired, so the pairs needn't be shuffled to be told apart.
    """
    kinds = account_kinds(t, program)
    wanted = leads_by_kind(t, program, kinds).withColumnRenamed("kind", "__kind")
    if leads is not None:
        wanted = wanted.join(leads.distinct(), "lead")
    rows = _with_held(accounts.distinct().join(kinds, "cust_acct_id"), t)
    return join_low_cardinality(rows, wanted, [("kind", "__kind")]).where(_not_held()).drop("kind", "__kind", "__held")


def _missing_detail() -> list:
    return ["cust_acct_name", "sales_curmth", "hrsa_start_date", "hrsa_term_date",
            F.col("pvp_participation_flag").alias("pvp_flag")]


def missing_wac_contracts(t) -> DataFrame:
    """Distinct WAC pairs not held, with live account detail."""
    master = t.accounts.where(is_live()).select("cust_acct_id", *_missing_detail(), "phs_340b_id", "status", "cust_chn_id")
    accounts = _wac_accounts(t).select("cust_acct_id", "entity_type").join(master, "cust_acct_id")
    names = t.derived("eligible_leads", eligible_leads).where(F.col("program") == "WAC").select("lead", "lead_name")
    return missing_pairs(t, "WAC", accounts, names).select(
        "cust_acct_id", "cust_acct_name", "sales_curmth", "hrsa_start_date", "hrsa_term_date", "pvp_flag", "lead",
        "lead_name", "phs_340b_id", F.lit(None).cast("string").alias("expansion_entity"), "entity_type", "status",
        "cust_chn_id")


def missing_phs_contracts(t) -> DataFrame:
    """PHS pairs not held, with active account detail; repeated pairs stay."""
    master = t.accounts.where(is_active()).select("cust_acct_id", *_missing_detail(), "phs_340b_id", "status")
    return expected_phs_pairs(t, _with_held(master, t)).where(_not_held()).select(
        "cust_acct_id", "cust_acct_name", "sales_curmth", "hrsa_start_date", "hrsa_term_date", "pvp_flag", "lead",
        "lead_name", "phs_340b_id", "expansion_entity", "entity_type", "status")


def missing_contract_trend(t) -> DataFrame:
    """Per programme and calendar month, how many expected pairs had been loaded by the month's end, and how many had not.

    A pair counts from the month in which it was first loaded.  All pairs are
    counted by kind of account and only held ones one by one, so the work grows
    with accounts and holdings.
    """
    month = lambda loaded_at: F.trunc(utc_day_text(loaded_at).cast("date"), "month")
    first = _held_rows(t, "loaded_at").groupBy("cust_acct_id", F.col("cntrct_lead_id").alias("lead")).agg(month(F.min("loaded_at")).alias("month"))
    both = t.holdings.select(month("loaded_at").alias("month"), F.explode(F.array(F.lit("WAC"), F.lit("PHS"))).alias("program")).distinct() \
        .select("program", "month", F.lit(0).alias("expected"), F.lit(0).alias("held"))
    for name in ("WAC", "PHS"):
        kinds = account_kinds(t, name)
        leads = leads_by_kind(t, name, kinds)
        expected = kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("accounts")).join(leads, "kind") \
            .select(F.lit(name).alias("program"), F.lit(None).cast("date").alias("month"), F.col("accounts").alias("expected"), F.lit(0).alias("held"))
        held = first.join(kinds, "cust_acct_id").join(leads, ["kind", "lead"]) \
            .select(F.lit(name).alias("program"), "month", F.lit(0).alias("expected"), F.lit(1).alias("held"))
        both = both.unionByName(expected).unionByName(held.where("month is not null"))
    both = both.groupBy("program", "month").agg(F.sum("expected").alias("expected"), F.sum("held").alias("held"))
    program = Window.partitionBy("program")
    return both.select("program", "month", F.sum("expected").over(program).alias("expected_pairs"),
                       F.sum("held").over(program.orderBy("month")).alias("held_pairs")) \
        .where("month is not null").withColumn("missing_pairs", F.col("expected_pairs") - F.col("held_pairs"))


def wac_submission(t) -> DataFrame:
    """Submission rows adding the missing WAC contracts, with the fixed submission codes."""
    live = t.accounts.where(is_live()).select("cust_acct_id", "sales_curmth", "hrsa_term_date")
    accounts = live.join(t.accounts.select("cust_acct_id", "cust_acct_name"), "cust_acct_id")
    blank = F.lit("")
    return missing_pairs(t, "WAC", accounts, t.leads.select("lead", "lead_name")).select(
        blank.alias("ppm"), F.lit("A").alias("add"), "cust_acct_id", "cust_acct_name", "lead",
        "lead_name", F.lit("1").alias("priority"), F.lit("Z").alias("preference"),
        blank.alias("mark_up"), blank.alias("change_by"), blank.alias("change_on"), F.lit("N").alias("block_id"),
        F.lit("N").alias("contract_block"), "sales_curmth", "hrsa_term_date")


def phs_submission(t) -> DataFrame:
    """Submission rows adding the missing PHS contracts with each lead's priority and preference."""
    active = t.accounts.where(is_active()).select("cust_acct_id", "phs_340b_id", "sales_curmth", "hrsa_start_date", "hrsa_term_date")
    accounts = active.join(t.accounts.select("cust_acct_id", "cust_acct_name", "national_grp_cd"), "cust_acct_id")
    return missing_pairs(t, "PHS", accounts, t.leads.select("lead", "lead_name", "dmem_prio", "dmem_pref")).select(
        "cust_acct_id", "cust_acct_name", "lead", "lead_name", "dmem_prio", "dmem_pref", "phs_340b_id", "sales_curmth",
        "hrsa_start_date", "hrsa_term_date", "national_grp_cd")


def requested_codes(t) -> DataFrame:
    return t.ref_list("requested").select(F.col("code").alias("cust_acct_id"))


def adhoc_contracts(t) -> DataFrame:
    """Held contracts of requested accounts, with the lead lookup's name where known."""
    held = t.derived("held_contracts", held_contracts).select(
        "cust_acct_id", "cntrct_lead_id", F.col("lead_name").alias("held_lead_name"), "lead_type", "markup_cont",
        "cont_prefd")
    master = t.accounts.select("cust_acct_id", "cust_acct_name")
    lookup = t.leads.select(F.col("lead").alias("__lead"), F.col("lead_name").alias("lookup_lead_name"))
    joined = requested_codes(t).join(held, "cust_acct_id").join(master, "cust_acct_id")
    joined = joined.join(lookup, joined["cntrct_lead_id"] == lookup["__lead"], "left")
    return joined.select("cust_acct_id", "cust_acct_name", "cntrct_lead_id", "held_lead_name", "lead_type",
                         "markup_cont", "cont_prefd", "lookup_lead_name").distinct()


def adhoc_submission(t) -> DataFrame:
    """WAC submission rows of requested accounts."""
    rows = t.derived("wac_submission", wac_submission)
    return semi(rows, requested_codes(t), "cust_acct_id").select(rows.columns).distinct()


def main_lead_master_updates(t, tie_breaker: bool = False) -> DataFrame:
    """Accounts whose stored main lead is missing or differs from the one they should have, with both."""
    stored = t.account_main_leads.select("cust_acct_id", F.col("main_lead").alias("old_main_lead"))
    new = main_lead_assignment(t, tie_breaker).withColumnRenamed("main_lead", "new_main_lead")
    return new.join(stored, "cust_acct_id", "left").where(~F.col("old_main_lead").eqNullSafe(F.col("new_main_lead"))) \
        .select("cust_acct_id", "old_main_lead", "new_main_lead")


def store_main_leads(t, root: str, set_on: dt.date, tie_breaker: bool = False) -> DataFrame:
    """Store the main leads anew with the updates that are due, and return these.

    The new table is a version below ``root/main_leads``, which readers switch
    to once it is complete.  All other stored leads stay as they are.
    """
    spark, leads, updates = t.spark, f"{root}/main_leads", f"{root}/main_lead_updates"
    version = (current_version(spark, leads) or 0) + 1
    write_version(main_lead_master_updates(t, tie_breaker), updates, version)
    changed = read_version(spark, updates, version)
    new = changed.select("cust_acct_id", F.col("new_main_lead").alias("main_lead"), F.lit(set_on).alias("set_on"))
    write_version(anti(t.account_main_leads, changed, "cust_acct_id").unionByName(new), leads, version)
    return changed


#: Holdings that one task of the contract coverage sorts and groups, on average.
HOLDINGS_PER_TASK = 500_000


def contract_coverage(t) -> DataFrame:
    """Unbroken periods in which an account was eligible for a lead, with the days until the next one.

    Holdings that overlap or follow each other by a day form one period.  All
    steps keep the rows of an account and lead together, so these are shuffled
    once, over more tasks the more holdings there are.
    """
    pair = ["cust_acct_id", "cntrct_lead_id"]
    # An open end lies behind every date that can be delivered; Spark's dates go on after the year 9999.
    end = F.coalesce("elig_end", F.date_add(F.lit(OPEN_END).cast("date"), 2))
    tasks = max(int(t.spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(t.holdings.count() / HOLDINGS_PER_TASK))
    spans = t.holdings.where(F.col("cntrct_lead_id").isNotNull()).select(*pair, "holding_id", "elig_start", end.alias("until")) \
        .where(F.col("elig_start") <= F.col("until")).repartition(tasks, *pair).distinct()
    by_start = Window.partitionBy(*pair).orderBy("elig_start", "until", "holding_id")
    reach = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    periods = spans.withColumn("opens", F.coalesce(F.col("elig_start") > F.date_add(reach, 1), F.lit(True)).cast("int")) \
        .withColumn("period", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(*pair, "period").agg(F.min("elig_start").alias("covered_from"), F.max("until").alias("until"),
                                      F.count_distinct("holding_id").alias("holding_count"))
    following = F.lead("covered_from").over(Window.partitionBy(*pair).orderBy("covered_from"))
    return periods.select(*pair, "covered_from", F.when(F.col("until") <= F.lit(OPEN_END).cast("date"), F.col("until")).alias("covered_to"),
                          "holding_count", (F.datediff(following, "until") - 1).alias("gap_days"))


__all__ = ["store_main_leads", "missing_contract_trend", "main_lead_master_updates", "contract_coverage", "held_contracts", "held_lead_list", "program_account_list", "main_lead_assignment",
           "accounts_with_main_lead", "eligible_leads", "expected_wac_pairs", "expected_phs_pairs",
           "missing_wac_contracts", "missing_phs_contracts", "wac_submission", "phs_submission",
           "adhoc_contracts", "adhoc_submission", "DuplicateSourceError"]
