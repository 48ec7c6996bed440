"""Profit hierarchy and profitability facts: classification, segment filters,
profit per category and the hierarchy reload job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.functions.text import strip_white, utc_day_text
from assay.operators.hierarchy import SKIP_PREFIX, classify, level_columns, segment_leaves as _segment_leaves
from assay.operators.steps import run_steps
from assay.plans.pipeline import account_history_scd2
from assay.streaming.audit import LoadAudit, audit_frame

DEFAULT_SEGMENT = "PHARMA"
MONEY = "decimal(38,2)"


def hierarchy_classification(t) -> DataFrame:
    """Each hierarchy row with category and sub-category from the lineage rules."""
    return classify(t.profit_hierarchy, t.lineage_rules)


def segment_leaves(t, segment: str = DEFAULT_SEGMENT, width: int = 10) -> DataFrame:
    """One row: the segment's zero-filled leaves as a sorted list (a dimension-sized list)."""
    leaves = _segment_leaves(t.profit_hierarchy, segment, width)
    return leaves.agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))


def segment_profit_lines(t, segment: str = DEFAULT_SEGMENT, width: int = 10) -> DataFrame:
    """Profit lines whose profit centre is one of the segment's filled leaves (a semi join, not a list)."""
    leaves = _segment_leaves(t.profit_hierarchy, segment, width).withColumnRenamed("leaf", "profit_center")
    return t.profit_lines.join(leaves, "profit_center", "left_semi").select(t.profit_lines.columns)


def profit_by_category(t) -> DataFrame:
    """Gross profit and net sales per classified category, sub-category and fiscal period.

    Lines are first reduced per (profit centre, period): a partial aggregate
    that absorbs the hot profit centre before any shuffle, and leaves only a
    small table to join to the hierarchy.
    """
    lines = t.profit_lines.groupBy("profit_center", "fiscal_yr_period").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gross_profit").alias("gross_profit"),
        F.sum("net_sls").alias("net_sls"))
    classes = hierarchy_classification(t).select(F.col("leaf_node").alias("profit_center"), "category",
                                                 "sub_category")
    joined = lines.join(classes, "profit_center", "left")
    return joined.groupBy("category", "sub_category", "fiscal_yr_period").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gross_profit"),
        F.coalesce(F.sum("net_sls"), F.lit(0)).cast(MONEY).alias("net_sls"))


def _money(column: str, name: str | None = None) -> Column:
    """An exact sum of the non-null amounts, 0.00 without any."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(name or column)


def profit_by_account_history(t) -> DataFrame:
    """Profit and net sales by the chain and national group that the account had when the sale took effect.

    Lines are first summed per account, day and period, so an account with very
    many lines brings at most one row per day to the join with its versions.
    Lines without a version, those without an account included, form groups of
    their own, so the line counts add up to all lines.
    """
    lines = t.profit_lines.withColumn("day", utc_day_text("eff_dt").cast("date")).groupBy("cust_acct_id", "day", "fiscal_yr_period") \
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("gross_profit").alias("gross_profit"), F.sum("net_sls").alias("net_sls"))
    versions = t.derived("account_history_scd2", account_history_scd2).select(
        F.col("cust_acct_id").alias("account"), "cust_chn_id", "national_grp_cd", "effective_date", "expiration_date")
    valid = (F.col("cust_acct_id") == F.col("account")) & (F.col("effective_date") <= F.col("day")) & (F.col("day") < F.col("expiration_date"))
    return lines.join(versions, valid, "left") \
        .groupBy(F.col("account").isNotNull().alias("account_known"), "cust_chn_id", "national_grp_cd", "fiscal_yr_period") \
        .agg(F.sum("line_count").alias("line_count"), _money("gross_profit"), _money("net_sls"))


def hierarchy_paths(hierarchy: DataFrame) -> DataFrame:
    """``(leaf_node, path)``: the clean names of a leaf's levels from the top, without blank ones and roll-ups."""
    kept = F.filter(F.array(*level_columns(hierarchy)), lambda v: v.isNotNull() & (strip_white(v) != "") & ~v.startswith(SKIP_PREFIX))
    return hierarchy.select("leaf_node", F.transform(kept, lambda v: F.regexp_replace(F.lower(strip_white(v)), "[\r\n]", "")).alias("path"))


def profit_statement(t) -> DataFrame:
    """Gross profit and net sales of every node of the hierarchy per fiscal period, with year-to-date and prior-year figures.

    A node is the list of names from the top down to it; the empty list is the
    whole company, lines without a leaf included.
    """
    lines = t.profit_lines.groupBy("profit_center", "fiscal_yr", "accntng_prd").agg(_money("gross_profit"), _money("net_sls"))
    placed = lines.join(hierarchy_paths(t.profit_hierarchy), F.col("profit_center") == F.col("leaf_node"), "left") \
        .withColumn("path", F.coalesce("path", F.array().cast("array<string>")))
    nodes = F.transform(F.sequence(F.lit(0), F.size("path")), lambda n: F.slice("path", F.lit(1), n))
    periods = placed.select(F.explode(nodes).alias("node"), "fiscal_yr", "accntng_prd", "gross_profit", "net_sls") \
        .groupBy("node", "fiscal_yr", "accntng_prd").agg(_money("gross_profit"), _money("net_sls"))
    so_far = Window.partitionBy("node", "fiscal_yr").orderBy("accntng_prd")
    # A year has 16 periods at most, so a node's whole prior year fits in one array.
    years = periods.groupBy("node", (F.col("fiscal_yr") + 1).alias("fiscal_yr")).agg(F.collect_list(F.struct("accntng_prd", "gross_profit")).alias("prior"))
    reached = F.filter("prior", lambda p: p["accntng_prd"] <= F.col("accntng_prd"))
    prior = F.when(F.size(reached) > 0, F.aggregate(reached, F.lit(0).cast(MONEY), lambda total, p: (total + p["gross_profit"]).cast(MONEY)))
    return periods.withColumn("gross_profit_ytd", F.sum("gross_profit").over(so_far).cast(MONEY)).join(years, ["node", "fiscal_yr"], "left") \
        .select("node", "fiscal_yr", "accntng_prd", "gross_profit", "net_sls", "gross_profit_ytd", prior.alias("gross_profit_prior_ytd"))


DEFAULT_RELOAD_STEPS = ["SELECT * FROM hierarchy_lineage_view"]


def reload_hierarchy(spark: SparkSession, t, target_path: str, steps: list[str] | None = None,
                     params: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish the classified hierarchy as ``hierarchy_lineage_view``, run the load
    statements, write the last statement's result to ``target_path`` (a new
    location each run) and return (loaded table, audit row)."""
    audit = LoadAudit(source_table="profit_hierarchy", target_table=target_path, layer="gold",
                      process_name="hierarchy")
    try:
        classified = hierarchy_classification(t)
        result = run_steps(spark, steps or DEFAULT_RELOAD_STEPS, params, {"hierarchy_lineage_view": classified})
        result.write.mode("overwrite").parquet(target_path)
        loaded = spark.read.parquet(target_path)
        audit.source_count = t.profit_hierarchy.count()
        audit.target_count = loaded.count()
        audit.finish("succeeded")
    except Exception as error:
        audit.finish("failed", error)
        raise
    return loaded, audit_frame(spark, [audit])
