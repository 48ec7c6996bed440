"""Join operators: the salted and broadcast paths of the low-cardinality join agree with a
plain join, and the null behaviour of the anti, semi and flag joins."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from assay.operators.joins import anti, flag_matches, join_low_cardinality, semi, unmatched_or_null

# Made-up rows: one hot flag value carries most rows, with repeats and null flags.
BIG = ([(f"a{i}", "Y", i % 3) for i in range(60)] + [("a1", "Y", 1)] * 4
       + [("b1", "N", 0), ("b2", "N", 5), ("c1", None, 1), ("c2", None, None)])
SMALL = [("Y", "lead1", 1), ("Y", "lead2", 2), ("N", "lead3", 0), (None, "lead4", 1), ("Q", "lead5", 9)]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_low_cardinality_join_paths_agree(spark):
    big = spark.createDataFrame(BIG, "acct string, flag string, n int")
    small = spark.createDataFrame(SMALL, "b_flag string, lead string, limit int")
    plain = big.join(small, big["flag"] == small["b_flag"]).select("acct", "flag", "n", "lead", "limit")
    want = bag(plain)
    assert sum(want.values()) == 2 * 64 + 2
    for max_rows in (1_000_000, 0):
        got = join_low_cardinality(big, small, [("flag", "b_flag")], max_rows=max_rows, salt_buckets=7)
        assert bag(got.select("acct", "flag", "n", "lead", "limit")) == want


def test_low_cardinality_join_residual(spark):
    big = spark.createDataFrame(BIG, "acct string, flag string, n int")
    small = spark.createDataFrame(SMALL, "b_flag string, lead string, limit int")
    residual = F.col("n") < F.col("limit")
    plain = big.join(small, (big["flag"] == small["b_flag"]) & residual).select("acct", "lead")
    for max_rows in (1_000_000, 0):
        got = join_low_cardinality(big, small, [("flag", "b_flag")], residual=residual, max_rows=max_rows)
        assert bag(got.select("acct", "lead")) == bag(plain)


def test_null_semantics(spark):
    left = spark.createDataFrame([("1",), ("2",), ("3",), (None,), ("2",)], "k string")
    right = spark.createDataFrame([("2", "x"), ("3", None), (None, "y")], "k string, v string")
    assert bag(anti(left, right, "k")) == Counter({("1",): 1, (None,): 1})
    assert bag(semi(left, right, "k")) == Counter({("2",): 2, ("3",): 1})
    # A match whose value is null survives, unlike an anti join.
    kept = unmatched_or_null(left, right.withColumnRenamed("k", "rk"), "k", "rk", "v")
    assert bag(kept) == Counter({("1",): 1, ("3",): 1, (None,): 1})
    flagged = flag_matches(left, right.withColumnRenamed("k", "rk"), "k", "rk", "seen")
    assert bag(flagged) == Counter({("1", ""): 1, ("2", "Yes"): 2, ("3", "Yes"): 1, (None, ""): 1})
