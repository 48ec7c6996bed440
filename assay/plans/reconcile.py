"""Cross-layer reconciliation, control totals and high-water marks.

The audit log is reduced to its latest finished row per (table, layer) with a
partial aggregate, joined once to the configured datasets (each dataset fanned
out to its four layer lookups), and folded back to one row per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.aggregates import count_keys, fiscal_high_water as _fiscal_high_water, high_water_text, \
    last_load_date

LAYERS = ("landing", "bronze", "silver", "gold")
HOPS = (("source_landing", "source_count", "landing_count"), ("landing_bronze", "landing_count", "bronze_count"),
        ("bronze_silver", "bronze_count", "silver_count"), ("silver_gold", "silver_count", "gold_count"))
DEFAULT_PROCESS = "acct_master"
MONEY = "decimal(38,2)"
MEASURES = ("gross_profit", "net_sls")


def active_datasets(t, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """One row per active dataset of the process with the table name each layer is audited under."""
    config = t.pipeline_config.where((F.col("process_name") == process_name) & (F.col("interface_active") == "Y"))
    return config.groupBy(F.col("source_table_name").alias("dataset")).agg(
        F.max(F.struct("bronze_table_name", "silver_table_name", "is_gold_enable")).alias("c"))


def latest_audits(t, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """Latest finished audit row per (source table, layer), by start time then audit id."""
    audit = t.load_audit.where((F.col("process_name") == process_name)
                               & (F.lower(F.col("execution_status")) != "started"))
    return audit.groupBy("source_table", "layer").agg(
        F.max_by(F.struct("source_count", "target_count"), F.struct("start_time", "audit_id")).alias("a"))


def layer_counts(t, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    datasets = active_datasets(t, process_name)
    lookups = datasets.select("dataset", "c", F.explode(F.array(
        F.struct(F.lit("landing").alias("layer"), F.col("dataset").alias("source_table")),
        F.struct(F.lit("bronze").alias("layer"), F.col("dataset").alias("source_table")),
        F.struct(F.lit("silver").alias("layer"), F.col("c.bronze_table_name").alias("source_table")),
        F.struct(F.lit("gold").alias("layer"), F.col("c.silver_table_name").alias("source_table")))).alias("l"))
    lookups = lookups.select("dataset", "c", "l.layer", "l.source_table")
    joined = lookups.join(latest_audits(t, process_name), ["source_table", "layer"], "left")
    pick = lambda layer, field: F.max(F.when(F.col("layer") == layer, F.col(f"a.{field}")))
    return joined.groupBy("dataset").agg(
        F.first("c.is_gold_enable").alias("is_gold_enable"),
        pick("landing", "source_count").cast("bigint").alias("source_count"),
        *[pick(layer, "target_count").cast("bigint").alias(f"{layer}_count") for layer in LAYERS])


def layer_reconciliation(t, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """Per active dataset: latest audited counts per layer, a verdict per hop and an overall status."""
    counts = layer_counts(t, process_name)
    gold_checked = F.coalesce(F.col("is_gold_enable").isin("y", "Y"), F.lit(False))
    failures = []
    for name, a, b in HOPS:
        ok = F.coalesce(F.col(a) == F.col(b), F.lit(False))
        fail = ~ok if name != "silver_gold" else (gold_checked & ~ok)
        failures.append(F.when(fail, F.lit(name)))
    summary = F.array_compact(F.array(*failures))
    checked_missing = (F.col("source_count").isNull() | F.col("landing_count").isNull()
                       | F.col("bronze_count").isNull() | F.col("silver_count").isNull()
                       | (gold_checked & F.col("gold_count").isNull()))
    status = F.when(checked_missing, F.lit("missing")).when(F.size(summary) > 0, F.lit("failed")) \
        .otherwise(F.lit("passed"))
    return counts.select("dataset", "source_count", "landing_count", "bronze_count", "silver_count", "gold_count",
                         gold_checked.alias("gold_checked"), summary.alias("summary"), status.alias("status"))


def reconciliation_report(t, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """Nested form: per dataset, an identifier and count per layer, the messages and the status."""
    flat = layer_reconciliation(t, process_name)
    datasets = active_datasets(t, process_name).select("dataset", "c")
    joined = flat.join(datasets, "dataset")
    layer = lambda ident, count: F.struct(ident.alias("identifier"), F.col(count).alias("count"))
    return joined.select(
        "dataset", F.current_timestamp().alias("date_time"), "summary", "status",
        F.struct(layer(F.col("dataset"), "source_count").alias("source"),
                 layer(F.col("dataset"), "landing_count").alias("landing"),
                 layer(F.col("dataset"), "bronze_count").alias("bronze"),
                 layer(F.col("c.bronze_table_name"), "silver_count").alias("silver"),
                 layer(F.col("c.silver_table_name"), "gold_count").alias("gold")).alias("count_info"),
        F.coalesce(F.try_element_at("summary", F.lit(-1)), F.col("status")).alias("last_message"))


def fact_control_totals(t, years: list[int] | None = None) -> DataFrame:
    """Per fiscal year and measure: totals of lines loaded by the raw and by the reporting feed."""
    lines = t.profit_lines
    if years is not None:
        lines = lines.where(F.col("fiscal_yr").isin(list(years)))
    raw, bex = F.col("src_load_dt_raw").isNotNull(), F.col("src_load_dt_bex").isNotNull()
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(F.when(raw, F.col(m))).alias(f"raw_{m}"), F.sum(F.when(bex, F.col(m))).alias(f"bex_{m}")]
    totals = lines.groupBy("fiscal_yr").agg(*aggs)
    if years is not None:
        wanted = lines.sparkSession.createDataFrame([(int(y),) for y in years], "fiscal_yr int")
        totals = wanted.join(totals, "fiscal_yr", "left")
    rows = totals.select("fiscal_yr", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 F.coalesce(F.col(f"raw_{m}"), F.lit(0)).cast(MONEY).alias("raw_total"),
                 F.coalesce(F.col(f"bex_{m}"), F.lit(0)).cast(MONEY).alias("bex_total")) for m in MEASURES])).alias("r"))
    rows = rows.select("fiscal_yr", "r.measure", "r.raw_total", "r.bex_total")
    diff = (F.col("raw_total") - F.col("bex_total")).cast(MONEY)
    return rows.select("fiscal_yr", "measure", "raw_total", "bex_total", diff.alias("difference"),
                       F.when(diff == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"))


FACT_KEY = ["copa_doc_num", "copa_doc_item_num", "fiscal_yr_period"]


def fact_key_reconciliation(t) -> DataFrame:
    """Distinct fact keys loaded by the raw feed against those loaded by the reporting feed."""
    lines = t.profit_lines
    key = F.struct(*[F.col(c) for c in FACT_KEY])
    counts = lines.agg(
        F.count_distinct(F.when(F.col("src_load_dt_raw").isNotNull(), key)).alias("raw_keys"),
        F.count_distinct(F.when(F.col("src_load_dt_bex").isNotNull(), key)).alias("bex_keys"))
    return counts.select(F.col("raw_keys").cast("bigint"), F.col("bex_keys").cast("bigint"),
                         F.when(F.col("raw_keys") == F.col("bex_keys"), F.lit("passed"))
                         .otherwise(F.lit("failed")).alias("status"))


def source_high_water(t, column: str = "dttm_stamp_sec") -> DataFrame:
    """High-water mark of a ledger column as text for the next extract."""
    return high_water_text(t.profit_lines.select(column), column)


def fact_last_load_date(t) -> DataFrame:
    """Latest reporting-feed load date as text."""
    return last_load_date(t.profit_lines, "src_load_dt_bex")


def fiscal_high_water(t, column: str = "dttm_stamp_sec", stored_period: int | None = None) -> DataFrame:
    """Ledger high-water mark with roll-back to the period before a stored one."""
    return _fiscal_high_water(t.profit_lines, column, stored_period)


__all__ = ["layer_reconciliation", "reconciliation_report", "fact_control_totals", "fact_key_reconciliation",
           "source_high_water", "fact_last_load_date", "fiscal_high_water", "count_keys"]


def load_health(t) -> DataFrame:
    """Per active dataset and layer: its finished runs, last success, failures since then, and rows lost on the way."""
    step = lambda layer, source: F.struct(F.lit(layer).alias("layer"), F.col(source).alias("source_table"))
    gold = F.when(F.lower("is_gold_enable") == "y", step("gold", "silver_table_name"))
    steps = F.array_compact(F.array(step("landing", "source_table_name"), step("bronze", "source_table_name"),
                                    step("silver", "bronze_table_name"), gold))
    watched = t.pipeline_config.where(F.col("interface_active") == "Y") \
        .select("process_name", F.explode(steps).alias("step")).select("process_name", "step.*").distinct()
    key = ["process_name", "layer", "source_table"]
    status, at = F.lower("execution_status"), F.struct("start_time", "audit_id")
    finished = t.load_audit.where(status != "started").select(*key, status.alias("status"), at.alias("at"), "source_count", "target_count")
    success = F.col("status") == "succeeded"
    last = finished.where(success).groupBy(*key).agg(F.max("at").alias("last"))
    lost = F.when(success, F.greatest(F.coalesce(F.col("source_count") - F.col("target_count"), F.lit(0)), F.lit(0)))
    since = (F.col("status") == "failed") & (F.col("last").isNull() | (F.col("at") > F.col("last")))
    runs = finished.join(last, key, "left").groupBy(*key).agg(
        F.count("*").alias("runs"), F.max("last").getField("start_time").alias("last_success"),
        F.count_if(since).alias("failed_since"), F.sum(lost).alias("lost_rows"))
    state = F.when(F.col("last_success").isNull(), "never loaded").when(F.col("failed_since") > 0, "failing").otherwise("loaded")
    return watched.join(runs, key, "left").fillna(0, ["runs", "failed_since", "lost_rows"]) \
        .select(*key, "runs", "last_success", "failed_since", "lost_rows", state.alias("state"))
