"""Hierarchy classification rules and segment leaves."""

from __future__ import annotations

from assay.operators.hierarchy import classify, segment_leaves

H = ("leaf_node string, lvl_1 string, lvl_2 string, lvl_3 string, lvl_4 string, lvl_5 string, lvl_6 string, "
     "segment string, category string, sub_category string")
R = "rule_order int, parent_node string, lineage string, category string, sub_category string"


def test_highest_applying_rule_wins_and_others_keep_values(spark):
    hierarchy = spark.createDataFrame([
        ("1", "PHARMA", " East\r\n", "RETAIL", "MCK1 ROLLUP", None, "", "PHARMA", "old", "old"),
        ("2", "PHARMA", "West", None, None, None, None, "PHARMA", "keep", None),
        ("3", "MEDSURG", "mck1 thing", "Retail", None, None, None, "MEDSURG", None, None),
    ], H)
    rules = spark.createDataFrame([
        (10, "PHARMA", "['east', 'retail']", "Cost", "Rebates"),
        (20, "PHARMA", "['East']", "Revenue", "Direct"),
        (30, "PHARMA", "['mck1 rollup']", "Never", "Never"),
        (40, "PHARMA", "['east']", "Skipped", None),
        (5, "MEDSURG", None, "All", "Catch"),
        (6, "MEDSURG", "[' retail']", "Untrimmed", "Rule"),
    ], R)
    got = {r.leaf_node: (r.category, r.sub_category) for r in classify(hierarchy, rules).collect()}
    assert got == {"1": ("Revenue", "Direct"), "2": ("keep", None), "3": ("All", "Catch")}


def test_segment_leaves_fill_without_cutting(spark):
    hierarchy = spark.createDataFrame([
        ("410077", "P", None, None, None, None, None, "PHARMA", None, None),
        ("12345678901", "P", None, None, None, None, None, "PHARMA", None, None),
        ("999", "P", None, None, None, None, None, "Pharma", None, None),
    ], H)
    assert sorted(r.leaf for r in segment_leaves(hierarchy, "pharma").collect()) == ["0000410077", "12345678901"]
