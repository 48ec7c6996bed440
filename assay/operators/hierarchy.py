"""Rule-based classification of a flattened hierarchy.

A rule applies to a row when the row's top level equals the rule's parent
node, the rule's lineage set is a subset of the row's level tokens, and the
rule has a sub-category.  The highest ``rule_order`` among applying rules sets
category and sub-category; other rows keep theirs.

Instead of pairing every row with every rule of its parent, rules are indexed
by token: exploded rule tokens join exploded row tokens on (parent, token),
and a rule applies when all of its tokens matched.  Only pairs that share a
token are ever formed.  Rules with an empty lineage apply to every row of
their parent, so only the best of them per parent is kept before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.text import strip_white, zero_fill

SKIP_PREFIX = "MCK1"


def level_columns(df: DataFrame, prefix: str = "lvl_") -> list[str]:
    return [c for c in df.columns if c.lower().startswith(prefix)]


def lineage_tokens(df: DataFrame, levels: list[str], skip_prefix: str = SKIP_PREFIX):
    """Distinct level tokens: non-empty raw values not starting with ``skip_prefix``,
    stripped, lower-cased, CR and LF removed."""
    raw = F.array(*[F.col(c) for c in levels])
    kept = F.filter(raw, lambda v: v.isNotNull() & (v != F.lit("")) & ~v.startswith(skip_prefix))
    cleaned = F.transform(kept, lambda v: F.regexp_replace(F.lower(strip_white(v)), "[\r\n]", ""))
    return F.array_distinct(cleaned)


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with a sub-category, their lineage parsed into a lower-cased, untrimmed token set.

    A lineage that isn't a list fails the job, as its rule would otherwise be passed over.
    """
    parsed = F.from_json(F.lower(F.col("lineage")), "array<string>", {"allowSingleQuotes": "true"})
    lineage = F.when(F.col("lineage").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.coalesce(parsed, F.raise_error(F.concat(F.lit("lineage is not a list: "), F.col("lineage")))))
    return rules.where(F.col("sub_category").isNotNull()).select(
        "rule_order", "parent_node", "category", "sub_category", F.array_distinct(lineage).alias("rule_set"))


def classify(hierarchy: DataFrame, rules: DataFrame, key: str = "leaf_node", top: str = "lvl_1",
             category: str = "category", sub_category: str = "sub_category") -> DataFrame:
    """Same rows and schema as ``hierarchy``, category columns set by the winning rule."""
    prepared = prepare_rules(rules)
    levels = level_columns(hierarchy)
    row_tokens = hierarchy.select(key, F.col(top).alias("__top"),
                                  F.explode(lineage_tokens(hierarchy, levels)).alias("token"))
    indexed = prepared.where(F.size("rule_set") > 0).select(
        "rule_order", "parent_node", "category", "sub_category", F.size("rule_set").alias("__need"),
        F.explode("rule_set").alias("token"))
    matched = row_tokens.join(indexed, (row_tokens["__top"] == indexed["parent_node"])
                              & (row_tokens["token"] == indexed["token"])) \
        .groupBy(key, "rule_order", "category", "sub_category", "__need") \
        .agg(F.count(F.lit(1)).alias("__have")).where(F.col("__have") == F.col("__need")) \
        .select(key, "rule_order", "category", "sub_category")
    catch_all = prepared.where(F.size("rule_set") == 0).groupBy("parent_node").agg(
        F.max_by(F.struct("rule_order", "category", "sub_category"), F.col("rule_order")).alias("r"))
    catch_rows = hierarchy.select(key, F.col(top).alias("parent_node")).join(catch_all, "parent_node") \
        .select(key, "r.rule_order", "r.category", "r.sub_category")
    winners = matched.unionByName(catch_rows).groupBy(key).agg(
        F.max_by(F.struct("category", "sub_category"), F.col("rule_order")).alias("__win"))
    joined = hierarchy.join(winners, key, "left")
    hit = F.col("__win").isNotNull()
    return joined.select([
        (F.when(hit, F.col("__win.category")).otherwise(F.col(c)).alias(c) if c == category else
         F.when(hit, F.col("__win.sub_category")).otherwise(F.col(c)).alias(c) if c == sub_category else F.col(c))
        for c in hierarchy.columns
    ])


def segment_leaves(hierarchy: DataFrame, segment: str, width: int = 10) -> DataFrame:
    """Distinct zero-filled leaves whose segment equals the upper-cased argument."""
    return hierarchy.where(F.col("segment") == F.lit(segment.upper())) \
        .select(zero_fill("leaf_node", width).alias("leaf")).distinct()
