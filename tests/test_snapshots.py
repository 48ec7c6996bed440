"""Snapshot deliveries: the active flag and the change feed follow the two latest deliveries,
picked here by a direct scan of the (small) delivery list."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators.changes import apply_changes
from assay.plans import pipeline
from assay.sources import Tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_active_flag_and_change_feed(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    lines = pipeline.landing_lines(t, pipeline.SNAPSHOT_PIPELINE)
    deliveries = sorted({(r.arrived_at, r.file_path) for r in lines.select("arrived_at", "file_path").collect()})
    assert deliveries
    newest = deliveries[-1][1]
    before = deliveries[-2][1] if len(deliveries) > 1 else None  # one delivery: everything is new

    bronze = pipeline.snapshot_to_bronze(t)
    assert bronze.count() == lines.count()
    active = {r.input_file_name for r in bronze.where("is_active").select("input_file_name").distinct().collect()}
    assert active == {newest}

    old_state = pipeline.snapshot_state(lines.where(F.col("file_path") == F.lit(before)))
    new_state = pipeline.snapshot_state(lines.where(F.col("file_path") == newest))
    values = [c for c in pipeline.VALUE_COLUMNS if c != "cust_acct_id"]
    feed = pipeline.snapshot_change_rows(t)
    rebuilt = apply_changes(old_state, feed, "cust_acct_id", values)
    assert bag(rebuilt.select(new_state.columns)) == bag(new_state)
