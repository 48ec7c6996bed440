"""One run of the account load through all its layers, and what the runs so far have done.

All tables, checkpoints and the audit table of a load lie below one root.  Each
layer goes on from its own checkpoint, so a run that was cut off is finished by
the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.operators.quality import ACCOUNT_FEED_RULES
from assay.streaming.landing import ingest_files
from assay.streaming.layers import load_gold, load_history, load_silver


def load_delivered(spark: SparkSession, landing: str, root: str, schema: T.StructType, run_id: str, job_id: str = "accounts",
                   file_format: str = "csv", delivered_as: dict[str, str] | None = None, silver_steps: list[str] | None = None) -> None:
    """Load what was delivered to ``landing`` since the last run into bronze and silver."""
    ingest_files(spark, landing, f"{root}/bronze", f"{root}/checkpoints/bronze", schema, job_id, run_id, file_format, relative_to=landing,
                 audit_path=f"{root}/load_audit", delivered_as=delivered_as)
    load_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/silver_invalid", f"{root}/checkpoints/silver", job_id, run_id,
                steps=silver_steps, audit_path=f"{root}/load_audit")


def update_gold(spark: SparkSession, root: str, run_id: str, context: dict[str, str], job_id: str = "accounts", steps: list[str] | None = None) -> None:
    """Fold silver's new changes into the gold account table."""
    load_gold(spark, f"{root}/silver", f"{root}/gold", f"{root}/checkpoints/gold", context, job_id, run_id, steps, f"{root}/load_audit")


def update_history(spark: SparkSession, root: str, run_id: str, job_id: str = "accounts") -> None:
    """Bring the account history up to date with silver's new changes."""
    load_history(spark, f"{root}/silver", f"{root}/account_history", f"{root}/checkpoints/history", job_id, run_id, f"{root}/load_audit")


def _of(target: str, value: Column) -> Column:
    """A value of the run's successful or skipped load of ``target``."""
    return F.max(F.when((F.col("target_table") == target) & (F.col("execution_status") != "failed"), value))


def layer_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: its ``run_id`` and what it loaded into bronze, silver and gold, from the audit table."""
    details = {"valid": "valid_rows", "invalid": "invalid_rows", **dict(zip([r.name for r in ACCOUNT_FEED_RULES], ["bad_id", "bad_amount", "bad_date"]))}
    return spark.read.parquet(f"{root}/load_audit").groupBy("run_id").agg(
        _of("bronze", F.col("target_count")).alias("bronze_rows"),
        *[_of("silver", F.col("details")[name]).alias(column) for name, column in details.items()],
        _of("silver", F.col("target_count")).alias("silver_rows"),
        _of("gold", F.col("source_count")).alias("gold_changes"), _of("gold", F.col("target_count")).alias("gold_rows"))


HISTORY_FIGURES = ["versions_added", "versions_removed", "versions_changed", "changed_accounts", "version_count", "current_count"]


def history_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per run: its ``run_id`` and what it changed in the account history, from the audit table."""
    return spark.read.parquet(f"{root}/load_audit").groupBy("run_id").agg(
        *[_of("account_history", F.col("details")[name]).alias(name) for name in HISTORY_FIGURES])
