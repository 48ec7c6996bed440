"""Account-to-registry name linkage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.codes import PROGRAMME_CLASSES, is_live
from assay.operators.joins import anti
from assay.operators.linkage import accept, agrees, best_matches, blocked_matches, jaccard, name_score, normalise
from assay.sources.files import read_delimited

JACCARD_THRESHOLD = 0.25
SCORE_THRESHOLD = 0.85


def fuzzy_best_matches(t) -> DataFrame:
    """Best registered entity name for every distinct account name, over all pairs."""
    return best_matches(t.accounts, "cust_acct_name", t.entity_registry, "entity_name")


def fuzzy_accepted_matches(t, block_words: list[str] | None = None, jaccard_threshold: float = JACCARD_THRESHOLD,
                           score_threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Best matches kept by token overlap and score thresholds after block-word removal."""
    best = fuzzy_best_matches(t)
    return accept(best, block_words, jaccard_threshold, score_threshold).select(
        "left_name", "right_name", "left_clean", "right_clean", "jaro_winkler", "jaccard")


def fuzzy_match_blocked(t) -> DataFrame:
    """Best registered entity name for every distinct account name that shares a token with one."""
    return blocked_matches(t.accounts, "cust_acct_name", t.entity_registry, "entity_name")


PARTNER_COLUMNS = ["entry_id", "ship_to_acct_no", "partner_340b_id", "entity_name"]


def partner_names(t) -> DataFrame:
    """The uploaded confirmation list: each ship-to account with the entity id and name that the partner gave."""
    return t.ref_list("partner_confirm").where(F.col("sub_code").isNotNull()) \
        .select("entry_id", F.col("code").alias("ship_to_acct_no"), F.col("sub_code").alias("partner_340b_id"), F.col("detail").alias("entity_name"))


def read_partner_file(spark: SparkSession, path: str) -> DataFrame:
    """The confirmation list as the partner delivers it: delimited text whose header has ``PARTNER_COLUMNS``."""
    return read_delimited(spark, path).select(F.col("entry_id").cast("long"), *PARTNER_COLUMNS[1:]).where("partner_340b_id is not null")


def partner_name_check(t, jaccard_threshold: float = JACCARD_THRESHOLD, score_threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Each name in the partner's list beside the register's name for its entity id, with a verdict.

    ``unknown``: the register lacks the id; ``unnamed``: either has no name;
    else ``agrees`` or ``differs`` by the rule of the accepted name matches.
    A table given as ``partner_names`` takes the place of the uploaded list.
    """
    register = t.entity_registry.select(F.col("entity_id").alias("partner_340b_id"), F.col("entity_name").alias("registered_name"), F.lit(True).alias("known"))
    named = t.derived("partner_names", partner_names).join(register, "partner_340b_id", "left")
    a, b = normalise("entity_name"), normalise("registered_name")
    both = F.col("entity_name").isNotNull() & F.col("registered_name").isNotNull()
    scored = named.withColumns({"jaro_winkler": name_score(a, b), "jaccard": F.when(both, jaccard(a, b))})
    verdict = F.when(F.col("known").isNull(), "unknown").when(~both, "unnamed") \
        .when(agrees(jaccard_threshold, score_threshold), "agrees").otherwise("differs")
    return scored.select(*PARTNER_COLUMNS, "registered_name", "jaro_winkler", "jaccard", verdict.alias("verdict"))


def entity_id_suggestions(t) -> DataFrame:
    """Registered entity ids, found by name, for live programme accounts whose own id is missing or not registered.

    ``suggested_id`` is set if only one entity has the name that was found.
    """
    live = t.accounts.where(is_live() & F.col("acct_classification").isin(list(PROGRAMME_CLASSES))).select("cust_acct_id", "cust_acct_name", "phs_340b_id")
    unknown = anti(live, t.entity_registry.select(F.col("entity_id").alias("phs_340b_id")), "phs_340b_id")
    found = accept(best_matches(unknown, "cust_acct_name", t.entity_registry, "entity_name"))
    ids = t.entity_registry.groupBy("entity_name").agg(F.sort_array(F.collect_list("entity_id")).alias("candidate_ids"))
    return unknown.join(found.select(F.col("left_name").alias("cust_acct_name"), F.col("right_name").alias("entity_name"), "jaro_winkler", "jaccard"), "cust_acct_name") \
        .join(ids, "entity_name").select("cust_acct_id", "cust_acct_name", "phs_340b_id", "entity_name", "jaro_winkler", "jaccard", "candidate_ids",
                                         F.when(F.size("candidate_ids") == 1, F.col("candidate_ids")[0]).alias("suggested_id"))
