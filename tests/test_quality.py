"""Quality rules, quarantine split, fingerprints and the summary counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from assay.operators.quality import check_quality, fingerprint, quality_summary, split_valid

COLS = "cust_acct_id string, sales_amt string, changed_on string"
# Made-up feed lines, some deliberately malformed.
LINES = [("000001", "12.50", "2024-02-29"), (" ", "1", "2024-01-01"), ("000002", "N/A", "2023-02-29"),
         ("000003", None, "2024-01-05"), (None, "1,234.50", ""), ("000004", "-3", "2024-1-05")]


def test_rules_name_failures_in_order(spark):
    checked = check_quality(spark.createDataFrame(LINES, COLS))
    got = {r.cust_acct_id: list(r.dq_details) for r in checked.collect()}
    assert got["000001"] == [] and got["000003"] == []
    assert got[" "] == ["id_present"]
    assert got["000002"] == ["amount_numeric", "date_valid"]
    assert got[None] == ["id_present", "amount_numeric", "date_valid"]
    assert got["000004"] == ["date_valid"]


def test_valid_and_invalid_partition_the_input(spark):
    checked = check_quality(spark.createDataFrame(LINES, COLS))
    valid, invalid = split_valid(checked)
    assert valid.count() + invalid.count() == len(LINES)
    assert "dq_details" not in valid.columns and invalid.where(F.size("dq_details") == 0).count() == 0
    summary = {r.outcome: r.row_count for r in quality_summary(checked).collect()}
    assert summary == {"valid": 2, "invalid": 4, "id_present": 2, "amount_numeric": 2, "date_valid": 3}


def test_fingerprint_matches_source_convention(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "x"), ("null", "x")], "a string, b string")
    hashes = [r.h for r in df.select(fingerprint(["a", "b"]).alias("h")).collect()]
    assert hashes[0] == hashes[1] and hashes[2] == hashes[3]
    safer = [r.h for r in df.select(fingerprint(["a", "b"], "|").alias("h")).collect()]
    assert safer[0] != safer[1]
