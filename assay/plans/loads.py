"""Batch loads of the account layers with audit records, and caller SQL steps.

``load_account_layers`` writes bronze from the landing lines, then quarantine,
silver and gold each from the table written before it, each to a new location
under ``root``, and records one audit row per layer step (also when a step
fails).  ``account_activity_steps`` shows the
load-statement mechanism: ordered statements with bound parameters over
published views.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators.steps import run_steps
from assay.plans import pipeline
from assay.streaming.audit import LoadAudit, append_audit


def _load(audit: LoadAudit, frame: DataFrame, path: str, source_count) -> DataFrame:
    spark = frame.sparkSession
    try:
        frame.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        audit.source_count = source_count() if callable(source_count) else source_count
        audit.target_count = written.count()
        audit.finish("succeeded")
        return written
    except Exception as error:
        audit.finish("failed", error)
        raise


def load_account_layers(spark: SparkSession, t, root: str, job_id: str = "batch", run_id: str = "run-1",
                        context: dict[str, str] | None = None) -> DataFrame:
    """Load landing -> bronze -> silver (+ quarantine) -> gold and return this run's audit rows.

    Each layer is built from the table the previous step wrote, not recomputed from
    the landing lines, so every layer's work is done once.  Silver keeps the line
    provenance (arrival time, line number) the gold load orders changes by.
    """
    root = root.rstrip("/")
    records: list[LoadAudit] = []
    ids = {"job_id": F.lit(job_id), "run_id": F.lit(run_id)}
    written: dict[str, DataFrame] = {}
    landing_rows: list[int] = []

    def landing_count() -> int:
        if not landing_rows:
            landing_rows.append(pipeline.landing_lines(t, pipeline.INCREMENTAL_PIPELINE).count())
        return landing_rows[0]

    def layer_inputs():
        shared = {}
        if "bronze.accounts" in written:
            shared["bronze_lines"] = written["bronze.accounts"]
        if "silver.accounts" in written:
            shared["silver_rows"] = written["silver.accounts"]
        return t.with_tables(**shared)

    stages = [
        ("landing_feed", "bronze.accounts", "bronze",
         lambda: pipeline.bronze_lines(t).withColumns(ids), landing_count),
        ("bronze.accounts", "silver.accounts_invalid", "silver",
         lambda: pipeline.silver_quarantine(layer_inputs()).withColumns(ids),
         lambda: written["bronze.accounts"].count()),
        ("bronze.accounts", "silver.accounts", "silver",
         lambda: pipeline.silver_rows(layer_inputs()).withColumns(ids),
         lambda: written["bronze.accounts"].count()),
        ("silver.accounts", "gold.accounts", "gold",
         lambda: pipeline.silver_to_gold_upsert(layer_inputs(), **(context or {})),
         lambda: written["silver.accounts"].count()),
    ]
    try:
        for source, target, layer, build, source_count in stages:
            audit = LoadAudit(source_table=source, target_table=target, layer=layer, job_id=job_id, run_id=run_id,
                              process_name="acct_master", pipeline_name=pipeline.INCREMENTAL_PIPELINE)
            records.append(audit)
            written[target] = _load(audit, build(), f"{root}/{target}", source_count)
    finally:
        append_audit(spark, records, f"{root}/load_audit")
    return spark.read.parquet(f"{root}/load_audit").where(F.col("run_id") == run_id)


def load_account_dimension(spark: SparkSession, t, root: str) -> DataFrame:
    """Write the type-2 account dimension to a new location under ``root`` and read it back.

    Every load gets its own folder, so a reader of an earlier load is never
    overwritten under its feet; callers point the table at the returned data.
    """
    path = f"{root.rstrip('/')}/account_dimension/load={uuid.uuid4().hex}"
    pipeline.account_history_scd2(t).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ACTIVITY_STEPS = [
    "CREATE OR REPLACE TEMP VIEW live_holdings AS "
    "SELECT h.cust_acct_id, h.cntrct_lead_id FROM holdings h JOIN accounts a ON h.cust_acct_id = a.cust_acct_id "
    "WHERE upper(a.status) = 'ACTIVE'",
    "SELECT cust_acct_id, count(*) AS held_rows, count(DISTINCT cntrct_lead_id) AS held_leads, "
    ":run_id AS run_id FROM live_holdings GROUP BY cust_acct_id HAVING count(*) >= :min_rows",
]


def account_activity_steps(spark: SparkSession, t, run_id: str = "run-1", min_rows: int = 1,
                           steps: list[str] | None = None) -> DataFrame:
    """Run ordered load statements with bound parameters over the published tables."""
    return run_steps(spark, steps or ACTIVITY_STEPS, {"run_id": run_id, "min_rows": min_rows},
                     {"accounts": t.accounts, "holdings": t.holdings})
