"""Bronze -> silver -> gold as incremental jobs.

Silver: bronze is read as a stream; each micro-batch is checked, its invalid
lines go to the quarantine table, its valid lines are deduplicated (earliest
line wins) within the batch and against earlier silver batches through a
one-column row key, fingerprinted, and written with ``_commit_version`` =
batch id.  Silver is therefore also the change table that the loads after it
consume.

Gold and the account history are streams over silver with checkpoints of their
own, so each goes on where it stopped.  Both write the table's next state as a
new version, from the version before and the accounts that changed.  Rows are
counted while they are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assay.operators.changes import build_scd2, latest_changes
from assay.operators.quality import (ACCOUNT_FEED_RULES, INVALID, check_quality, dedupe, fingerprint,
                                     split_valid)
from assay.operators.steps import run_steps
from assay.sources.files import path_exists
from assay.sources.versions import current_version, read_current, read_version, write_version
from assay.streaming.audit import LoadAudit, audited, drain

BUSINESS_COLUMNS = ["change_type", "cust_acct_id", "cust_acct_name", "status", "acct_classification", "cust_chn_id",
                    "national_grp_cd", "phs_340b_id", "sales_amt", "changed_on"]
ORDER_COLUMNS = ["file_arrived_at", "input_file_name", "line_no"]


def row_key(columns: list[str]) -> Column:
    """Exact identity of a row's values as one short column: SHA-256 of their JSON object.

    JSON keeps the column names, so values cannot shift between columns, and a
    null is told apart from the text 'null'.  Silver stores it, so a new batch
    is deduplicated against earlier ones by reading one column, not all of them.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def load_silver(spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str, checkpoint: str,
                job_id: str, run_id: str, rules=ACCOUNT_FEED_RULES, steps: list[str] | None = None,
                audit_path: str | None = None) -> LoadAudit:
    """Drain new bronze rows into silver and quarantine, then stop."""
    audit = LoadAudit(source_table="bronze", target_table="silver", layer="silver", job_id=job_id, run_id=run_id)
    counts = {"read": 0, "invalid": 0, "written": 0, **{rule.name: 0 for rule in rules}}
    ids = {"job_id": F.lit(job_id), "run_id": F.lit(run_id)}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, quality, new = batch.sparkSession, Observation(), Observation()
        checked = check_quality(batch, rules)
        _, invalid = split_valid(checked.observe(
            quality, F.count(F.lit(1)).alias("read"), F.count_if(F.col("dq_record_status") == INVALID).alias("invalid"),
            *[F.count_if(F.array_contains("dq_details", rule.name)).alias(rule.name) for rule in rules]))
        invalid.drop("record_load_time").withColumns(ids).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        valid, _ = split_valid(checked)
        # By the key alone, so rows are shuffled once, both for this and for the join with earlier batches.
        rows = dedupe(valid.withColumn("row_key", row_key(BUSINESS_COLUMNS)), ["row_key"], ORDER_COLUMNS, [*BUSINESS_COLUMNS, *ORDER_COLUMNS])
        if path_exists(session, silver_path):
            seen = session.read.parquet(silver_path).where(F.col("batch_id") != batch_id).select("row_key")
            rows = rows.join(seen, "row_key", "left_anti")
        target = f"{silver_path}/batch_id={batch_id}"
        rows.withColumns({"record_hash": fingerprint(BUSINESS_COLUMNS), "_commit_version": F.lit(batch_id).cast("long"), **ids}) \
            .observe(new, F.count(F.lit(1)).alias("written")).write.mode("overwrite").parquet(target)
        if steps:
            session.read.parquet(target).createOrReplaceTempView("bronze_temp_table")
            run_steps(session, steps, {"run_id": run_id, "job_id": job_id})
        for name, n in {**quality.get, **new.get}.items():
            counts[name] += n

    def load() -> None:
        drain(spark.readStream.schema(spark.read.parquet(bronze_path).schema).parquet(bronze_path), write_batch, checkpoint)
        audit.source_count, audit.target_count = counts["read"], counts["written"]
        audit.details = {"valid": counts["read"] - counts["invalid"], "invalid": counts["invalid"],
                         **{rule.name: counts[rule.name] for rule in rules}}

    return audited(spark, audit, load, audit_path)


GOLD_VALUES = BUSINESS_COLUMNS[1:]
GOLD_ORDER = ["__changed", *ORDER_COLUMNS]
CHANGE_OPS = ["I", "U", "D"]


def _silver_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.readStream.schema(spark.read.parquet(silver_path).schema).parquet(silver_path)


def load_gold(spark: SparkSession, silver_path: str, gold_root: str, checkpoint: str, context: dict[str, str],
              job_id: str = "", run_id: str = "", steps: list[str] | None = None, audit_path: str | None = None) -> LoadAudit:
    """Fold the silver changes that no earlier run has folded into gold, then stop.

    Nothing new means no load, and the audit row says ``skipped``.  Its source
    count is the changes that contributed, its target count the accounts in
    gold after the run, and ``version`` the highest change version consumed.
    ``steps`` see the changed rows as ``silver_temp_table``.  The latest change
    of every account is kept, deletes included, so a change that arrives late
    can't bring a deleted account back; ``gold_table`` reads the others.
    """
    audit = LoadAudit(source_table="silver", target_table="gold", layer="gold", job_id=job_id, run_id=run_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, taken, left = batch.sparkSession, Observation(), Observation()
        fresh = batch.observe(taken, F.count_if(F.upper("change_type").isin(CHANGE_OPS)).alias("changes"), F.max("_commit_version").alias("version")) \
            .select(*GOLD_VALUES, "change_type", F.try_to_date(F.col("changed_on"), "yyyy-MM-dd").alias("__changed"), *ORDER_COLUMNS)
        before = current_version(session, gold_root, below=batch_id)
        if before is not None:
            old = read_version(session, gold_root, before)
            fresh = old.select(*GOLD_VALUES, F.col("__op").alias("change_type"), *GOLD_ORDER).unionByName(fresh)
        latest = latest_changes(fresh, key=F.trim(F.col("cust_acct_id")), order=GOLD_ORDER,
                                op=F.upper(F.col("change_type")), values=GOLD_VALUES + GOLD_ORDER)
        write_version(latest.withColumns({k: F.lit(v) for k, v in context.items()})
                      .observe(left, F.count_if(F.col("__op") != "D").alias("accounts")), gold_root, batch_id)
        if steps:
            batch.createOrReplaceTempView("silver_temp_table")
            run_steps(session, steps, {"version": str(taken.get["version"])})
        audit.source_count += taken.get["changes"]
        audit.target_count = left.get["accounts"]
        if taken.get["version"] is not None:
            audit.details["version"] = taken.get["version"]

    def load() -> None:
        audit.target_count = -1
        drain(_silver_stream(spark, silver_path), write_batch, checkpoint)
        if audit.target_count < 0:
            audit.target_count = gold_table(spark, gold_root).count() if current_version(spark, gold_root) is not None else 0
            audit.finish("skipped")

    return audited(spark, audit, load, audit_path)


def gold_table(spark: SparkSession, gold_root: str) -> DataFrame:
    """The accounts in gold after the last complete load."""
    return read_current(spark, gold_root).where("__op != 'D'").drop("__op", "__changed", *ORDER_COLUMNS)


TRACKED_COLUMNS = ["cust_acct_name", "status", "acct_classification", "cust_chn_id", "national_grp_cd", "phs_340b_id"]


def load_history(spark: SparkSession, silver_path: str, history_root: str, checkpoint: str, job_id: str = "", run_id: str = "",
                 audit_path: str | None = None) -> LoadAudit:
    """Bring the type-2 account history up to date with the silver changes that are new, then stop.

    Only accounts with a new change are built again, from all their changes in
    silver, so a late change may add, alter or remove earlier versions.  The
    others are carried over.  ``details`` of the audit row has the versions
    added, removed and changed, the accounts that these belong to, and the
    versions and current versions after the run; without new changes it says
    ``skipped``.  ``read_current`` reads the history.
    """
    audit = LoadAudit(source_table="silver", target_table="account_history", layer="gold", job_id=job_id, run_id=run_id)
    account = F.trim(F.col("cust_acct_id"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, after = batch.sparkSession, Observation()
        touched = batch.where(F.upper("change_type").isin(CHANGE_OPS)).select(account.alias("cust_acct_id")).distinct()
        changes = session.read.parquet(silver_path).where(F.upper("change_type").isin(CHANGE_OPS)) \
            .withColumns({"cust_acct_id": account, "__changed": F.try_to_date(F.col("changed_on"), "yyyy-MM-dd")}) \
            .join(touched, "cust_acct_id", "left_semi")
        history = build_scd2(changes, key=F.col("cust_acct_id"), day=F.col("__changed"), order=GOLD_ORDER,
                             op=F.upper(F.col("change_type")), tracked=TRACKED_COLUMNS)
        before = current_version(session, history_root, below=batch_id)
        old = history.limit(0) if before is None else read_version(session, history_root, before)
        if before is not None:
            history = old.join(touched, "cust_acct_id", "left_anti").unionByName(history)
        write_version(history.observe(after, F.count(F.lit(1)).alias("version_count"), F.count_if(F.col("curr_flg") == "Y").alias("current_count")),
                      history_root, batch_id)
        new = read_version(session, history_root, batch_id)
        found = version_changes(old.join(touched, "cust_acct_id", "left_semi"), new.join(touched, "cust_acct_id", "left_semi")).first()
        audit.details = {name: audit.details.get(name, 0) + n for name, n in found.asDict().items()} | after.get
        audit.source_count += batch.where(F.upper("change_type").isin(CHANGE_OPS)).count()
        audit.target_count = after.get["version_count"]

    def load() -> None:
        drain(_silver_stream(spark, silver_path), write_batch, checkpoint)
        if not audit.details:
            audit.finish("skipped")

    return audited(spark, audit, load, audit_path)


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: how many versions were added, removed and changed between two states of the history, and of how many accounts."""
    values = ["expiration_date", *TRACKED_COLUMNS]
    key = ["cust_acct_id", "effective_date"]
    both = old.select(*key, F.struct(*values).alias("old")).join(new.select(*key, F.struct(*values).alias("new")), key, "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    kinds = {"versions_added": F.col("old").isNull(), "versions_removed": F.col("new").isNull(),
             "versions_changed": F.col("old").isNotNull() & F.col("new").isNotNull() & differs}
    by_account = both.groupBy("cust_acct_id").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
    return by_account.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in kinds],
                          F.count_if(sum(F.col(name) for name in kinds) > 0).alias("changed_accounts"))
