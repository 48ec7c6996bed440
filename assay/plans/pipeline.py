"""The account-change pipeline as batch plans over landing lines.

Landing lines (one row per delivered line, with its file and arrival time) are
the bronze input.  These functions give the whole-table result of each layer;
the streaming jobs in ``assay.streaming`` run the same transforms batch by
batch.  Per-key reductions are partial aggregates, so the hot account that
carries a tenth of all changes is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.aggregates import validity_marks as _validity_marks
from assay.operators.changes import build_scd2, diff_snapshots, latest_per_key, upsert
from assay.operators.quality import (ACCOUNT_FEED_RULES, check_quality, dedupe, fingerprint, quality_summary as
                                     _quality_summary, split_valid)

BUSINESS_COLUMNS = ["change_type", "cust_acct_id", "cust_acct_name", "status", "acct_classification", "cust_chn_id",
                    "national_grp_cd", "phs_340b_id", "sales_amt", "changed_on"]
VALUE_COLUMNS = BUSINESS_COLUMNS[1:]
TRACKED_COLUMNS = ["cust_acct_name", "status", "acct_classification", "cust_chn_id", "national_grp_cd",
                   "phs_340b_id"]
INCREMENTAL_PIPELINE = "acct_feed"
SNAPSHOT_PIPELINE = "acct_snapshot"
CHANGE_OPS = ("I", "U", "D")


def landing_lines(t, pipeline: str) -> DataFrame:
    return t.landing_feed.where(F.col("pipeline_name") == pipeline)


def bronze_lines(t, pipeline: str = INCREMENTAL_PIPELINE) -> DataFrame:
    """Bronze rows of a pipeline: business columns as text, file provenance and arrival time."""
    return landing_lines(t, pipeline).select(F.col("file_path").alias("input_file_name"), "line_no",
                                             *BUSINESS_COLUMNS, "arrived_at")


def checked_bronze(t, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Bronze rows with quality status; a written bronze table given as ``bronze_lines`` is used as is."""
    return check_quality(t.derived("bronze_lines", bronze_lines), rules)


def silver_rows(t, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Distinct valid rows; the earliest line (arrival, file, line) survives and gives provenance."""
    valid, _ = split_valid(checked_bronze(t, rules))
    order = [F.col("arrived_at"), F.col("input_file_name"), F.col("line_no")]
    distinct = dedupe(valid, BUSINESS_COLUMNS, order, ["input_file_name", "arrived_at", "line_no"])
    return distinct.withColumn("record_hash", fingerprint(BUSINESS_COLUMNS))


def bronze_to_silver(t, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """The silver table: distinct valid bronze rows with provenance and fingerprint."""
    return silver_rows(t, rules).select(*BUSINESS_COLUMNS, "input_file_name", "record_hash")


def silver_quarantine(t, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Every bronze line failing a rule, repeats kept, with the failed rule names."""
    _, invalid = split_valid(checked_bronze(t, rules))
    return invalid.select("input_file_name", "line_no", *BUSINESS_COLUMNS, "dq_record_status", "dq_details")


def quality_summary(t, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Valid, invalid and per-rule failure counts over all bronze lines."""
    return _quality_summary(checked_bronze(t, rules), rules)


def _change_order():
    return [F.try_to_date(F.col("changed_on"), "yyyy-MM-dd"), F.col("arrived_at"), F.col("input_file_name"),
            F.col("line_no")]


def silver_to_gold_upsert(t, business_unit: str = "pharma", segment_name: str = "340b",
                          source_system_name: str = "account_feed") -> DataFrame:
    """Gold account table: latest change per trimmed id wins, deletes remove the account."""
    silver = t.derived("silver_rows", silver_rows)
    gold = upsert(silver, key=F.trim(F.col("cust_acct_id")), order=_change_order(),
                  op=F.upper(F.col("change_type")), values=VALUE_COLUMNS)
    return gold.select(*VALUE_COLUMNS, F.lit(business_unit).alias("business_unit"),
                       F.lit(segment_name).alias("segment_name"),
                       F.lit(source_system_name).alias("source_system_name"))


def account_history_scd2(t) -> DataFrame:
    """Type-2 account dimension from the silver changes."""
    silver = silver_rows(t).where(F.upper(F.col("change_type")).isin(list(CHANGE_OPS)))
    return build_scd2(silver, key=F.trim(F.col("cust_acct_id")),
                      day=F.try_to_date(F.col("changed_on"), "yyyy-MM-dd"), order=_change_order(),
                      op=F.upper(F.col("change_type")), tracked=TRACKED_COLUMNS)


def validity_marks(t) -> DataFrame:
    """Latest effective and latest real expiry date of the account dimension."""
    return _validity_marks(account_history_scd2(t))


def dimension_key_reconciliation(t) -> DataFrame:
    """Distinct account keys of silver (gold table) against current keys of the dimension."""
    silver = silver_to_gold_upsert(t).select(F.col("cust_acct_id").alias("k"), F.lit(0).alias("side"))
    gold = account_history_scd2(t).where(F.col("curr_flg") != "NA") \
        .select(F.col("cust_acct_id").alias("k"), F.lit(1).alias("side"))
    keys = silver.unionByName(gold).distinct()
    counts = keys.agg(F.count_if(F.col("side") == 0).alias("silver_keys"),
                      F.count_if(F.col("side") == 1).alias("gold_keys"))
    return counts.select("silver_keys", "gold_keys",
                         F.when(F.col("silver_keys") == F.col("gold_keys"), F.lit("passed"))
                         .otherwise(F.lit("failed")).alias("status"))


def _delivery_marks(lines: DataFrame) -> DataFrame:
    """Rows (file_path, __side): the latest delivery by (arrival, path) as ``new`` and the one
    before it as ``old`` (absent when there is none).

    Lines are first reduced to distinct deliveries (a partial aggregate, one row
    per delivered file); the two picks are one-row maxima, the second over the
    deliveries before the first.  The result has at most two rows, so joining
    lines to it is a broadcast hash join on file_path.
    """
    deliveries = lines.select(F.struct("arrived_at", "file_path").alias("d")).distinct()
    latest = deliveries.agg(F.max("d").alias("__latest"))
    earlier = deliveries.join(F.broadcast(latest), F.col("d") < F.col("__latest"))
    previous = earlier.agg(F.max("d").alias("__previous"))
    picks = latest.join(F.broadcast(previous), F.col("__previous") < F.col("__latest"), "left")
    sides = F.explode(F.array(F.struct(F.col("__latest.file_path").alias("file_path"), F.lit("new").alias("side")),
                              F.struct(F.col("__previous.file_path").alias("file_path"),
                                       F.lit("old").alias("side"))))
    return picks.select(sides.alias("m")).select(F.col("m.file_path").alias("file_path"),
                                                 F.col("m.side").alias("__side")) \
        .where(F.col("file_path").isNotNull())


def snapshot_to_bronze(t) -> DataFrame:
    """All snapshot lines; only the latest non-empty delivery's lines are active.

    A delivery with no lines has no rows, so it can never become the latest.
    """
    lines = landing_lines(t, SNAPSHOT_PIPELINE)
    latest = _delivery_marks(lines).where(F.col("__side") == "new")
    marked = lines.join(F.broadcast(latest), "file_path", "left")
    return marked.select(F.col("file_path").alias("input_file_name"), "line_no", *BUSINESS_COLUMNS,
                         F.col("__side").isNotNull().alias("is_active"))


def snapshot_state(lines: DataFrame) -> DataFrame:
    """Keyed state of one delivery: trimmed non-empty id -> values of its highest line."""
    keyed = lines.withColumn("__key", F.trim(F.col("cust_acct_id"))).where(F.length("__key") > 0) \
        .select("__key", "line_no", *[c for c in VALUE_COLUMNS if c != "cust_acct_id"])
    state = latest_per_key(keyed, ["__key"], [F.col("line_no")]).drop("line_no")
    return state.withColumnRenamed("__key", "cust_acct_id")


def snapshot_change_rows(t) -> DataFrame:
    """Change feed between the two latest snapshot deliveries."""
    lines = landing_lines(t, SNAPSHOT_PIPELINE)
    tagged = lines.join(F.broadcast(_delivery_marks(lines)), "file_path")
    new_state = snapshot_state(tagged.where(F.col("__side") == "new"))
    old_state = snapshot_state(tagged.where(F.col("__side") == "old"))
    values = [c for c in VALUE_COLUMNS if c != "cust_acct_id"]
    return diff_snapshots(old_state, new_state, "cust_acct_id", values)


def gold_master_differences(t) -> DataFrame:
    """Every value in which the gold account table differs from the account master, one row per account and column.

    An account that only one of them has gives a single row, for its id.
    """
    gold = t.derived("silver_to_gold_upsert", silver_to_gold_upsert).select("cust_acct_id", F.struct("cust_acct_id", *TRACKED_COLUMNS).alias("gold"))
    master = t.accounts.select("cust_acct_id", F.struct("cust_acct_id", *TRACKED_COLUMNS).alias("master"))
    one = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(f"gold.{c}").alias("gold_value"), F.col(f"master.{c}").alias("master_value"))
    in_both = F.col("gold").isNotNull() & F.col("master").isNotNull()
    pairs = F.when(in_both, F.array(*[one(c) for c in TRACKED_COLUMNS])).otherwise(F.array(one("cust_acct_id")))
    return gold.join(master, "cust_acct_id", "full_outer").select("cust_acct_id", F.explode(pairs).alias("pair")).select("cust_acct_id", "pair.*") \
        .where(~F.col("gold_value").eqNullSafe(F.col("master_value")))
