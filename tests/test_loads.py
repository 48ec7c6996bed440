"""Layered batch load: one audit row per step, and layers built from the written tables
hold exactly what the whole-table plans give."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from assay.plans import pipeline
from assay.plans.loads import load_account_dimension, load_account_layers
from assay.sources import Tables


def rows(df, columns):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layers_and_audit(spark, data_root, tmp_path, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    root = str(tmp_path / folder)
    audit = {r.target_table: r for r in load_account_layers(spark, t, root).collect()}
    assert set(audit) == {"bronze.accounts", "silver.accounts_invalid", "silver.accounts", "gold.accounts"}
    assert all(r.execution_status == "succeeded" and r.error_message is None for r in audit.values())

    landing = pipeline.landing_lines(t, pipeline.INCREMENTAL_PIPELINE).count()
    assert audit["bronze.accounts"].source_count == landing == audit["bronze.accounts"].target_count
    quarantine = pipeline.silver_quarantine(t)
    silver = pipeline.bronze_to_silver(t)
    gold = pipeline.silver_to_gold_upsert(t)
    assert audit["silver.accounts_invalid"].target_count == quarantine.count()
    assert audit["silver.accounts"].source_count == landing
    assert audit["silver.accounts"].target_count == silver.count()
    assert audit["gold.accounts"].source_count == silver.count()

    read = lambda name: spark.read.parquet(f"{root}/{name}")
    assert rows(read("silver.accounts_invalid"), quarantine.columns) == rows(quarantine, quarantine.columns)
    assert rows(read("silver.accounts"), silver.columns) == rows(silver, silver.columns)
    assert rows(read("gold.accounts"), gold.columns) == rows(gold, gold.columns)


def test_each_dimension_load_gets_a_new_location(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    first = load_account_dimension(spark, t, str(tmp_path))
    second = load_account_dimension(spark, t, str(tmp_path))
    folders = lambda df: {os.path.dirname(f) for f in df.inputFiles()}
    assert folders(first).isdisjoint(folders(second))
    want = pipeline.account_history_scd2(t)
    assert rows(first, want.columns) == rows(second, want.columns) == rows(want, want.columns)
