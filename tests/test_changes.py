"""Row-change operators: merges, snapshot diffs, upserts and type-2 history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assay.operators.changes import (DuplicateSourceError, apply_changes, backfill, build_scd2, diff_snapshots,
                                     merge_update, update_where, upsert)

D = dt.date


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_update_where_keeps_row_on_null_condition(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "id int, v string")
    out = update_where(df, F.col("v") == "x", {"v": F.lit("z")})
    assert rows(out, ["id"]) == [(1, None), (2, "z"), (3, "y")]


def test_merge_update_fails_on_two_sources_unless_tie_breaker(spark):
    target = spark.createDataFrame([("a", None), ("b", "old")], "k string, lead string")
    source = spark.createDataFrame([("a", "181126"), ("a", "178018")], "k string, lead string")
    with pytest.raises(DuplicateSourceError):
        merge_update(target, source, ["k"], {"lead": "lead"})
    merged = merge_update(target, source, ["k"], {"lead": "lead"}, order_by=F.col("lead"))
    assert rows(merged, ["k"]) == [("a", "178018"), ("b", "old")]


def test_backfill_only_fills_nulls(spark):
    target = spark.createDataFrame([("1", None), ("2", "kept"), ("3", None)], "id string, name string")
    source = spark.createDataFrame([("1", "one"), ("2", "two")], "id string, nm string")
    out = backfill(target, source, "id", "id", "name", "nm")
    assert rows(out, ["id"]) == [("1", "one"), ("2", "kept"), ("3", None)]


def test_diff_then_apply_gives_new_snapshot(spark):
    old = spark.createDataFrame([("1", "a", None), ("2", "b", "x"), ("3", "c", "y")], "k string, v string, w string")
    new = spark.createDataFrame([("1", "a", None), ("2", "b", "z"), ("4", "d", None)], "k string, v string, w string")
    feed = diff_snapshots(old, new, "k", ["v", "w"])
    kinds = sorted((r.k, r._change_type) for r in feed.collect())
    assert kinds == [("2", "update_postimage"), ("2", "update_preimage"), ("3", "delete"), ("4", "insert")]
    assert rows(apply_changes(old, feed, "k", ["v", "w"]), ["k"]) == rows(new, ["k"])


def test_upsert_latest_wins_delete_removes_and_is_idempotent(spark):
    changes = spark.createDataFrame(
        [("1 ", "I", D(2024, 1, 1), 1, "a"), ("1", "U", D(2024, 1, 3), 2, "b"), ("2", "I", D(2024, 1, 1), 3, "c"),
         ("2", "D", D(2024, 1, 2), 4, "c"), ("3", "x", D(2024, 1, 1), 5, "bad")],
        "id string, op string, day date, seq int, v string")
    def run(df):
        return upsert(df, key=F.trim(F.col("id")), order=[F.col("day"), F.col("seq")], op=F.upper(F.col("op")),
                      values=["id", "v"], key_name="id")
    once = run(changes)
    assert rows(once, ["id"]) == [("1", "b")]
    assert rows(run(changes.unionByName(changes)), ["id"]) == rows(once, ["id"])


def test_scd2_versions(spark):
    changes = spark.createDataFrame(
        [("k", "I", D(2024, 1, 1), 1, "a"), ("k", "U", D(2024, 1, 5), 2, "a"), ("k", "U", D(2024, 2, 1), 3, "b"),
         ("k", "D", D(2024, 3, 1), 4, "b"), ("k", "I", D(2024, 4, 1), 5, "c"),
         ("k", "U", D(2024, 4, 1), 6, "d")],
        "id string, op string, day date, seq int, v string")
    dim = build_scd2(changes, key=F.col("id"), day=F.col("day"), order=[F.col("day"), F.col("seq")],
                     op=F.col("op"), tracked=["v"], key_name="id")
    assert rows(dim, ["obj_vrs"]) == [
        ("k", 1, "a", D(2024, 1, 1), D(2024, 2, 1), "N"),
        ("k", 2, "b", D(2024, 2, 1), D(2024, 3, 1), "N"),
        ("k", 3, "d", D(2024, 4, 1), D(9999, 12, 31), "Y"),
    ]
