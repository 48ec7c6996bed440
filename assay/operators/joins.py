"""Join operators with the null behaviour of the source reports.

Physical strategy is left to Catalyst and adaptive execution, which converts a
shuffle join into a broadcast join only after measuring the built side at
runtime.  ``broadcast_checked`` is for the few joins whose keys have very low
cardinality (one flag value for every row), where a shuffle would put every
row in one partition: it counts the lookup side first and broadcasts it only
under a row bound, otherwise it salts the join so the hot key is spread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000
SALT_BUCKETS = 64


def anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (null keys never match)."""
    return left.join(right, on, "left_anti")


def semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with at least one match; never multiplies rows."""
    return left.join(right, on, "left_semi")


def unmatched_or_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      right_value: str) -> DataFrame:
    """Left join, then keep rows whose right-hand *value* is null.

    Unlike an anti join this keeps rows that match a right row whose value is
    null.  The right side is reduced to keys that have a non-null value, which
    yields exactly the same rows without multiplying the left side.
    """
    named = right.where(F.col(right_value).isNotNull()).select(F.col(right_key).alias("__key")).distinct()
    return left.join(named, left[left_key] == named["__key"], "left_anti")


def flag_matches(left: DataFrame, right: DataFrame, left_key: str, right_key: str, flag: str,
                 yes: str = "Yes", no: str = "") -> DataFrame:
    """Add ``flag``: ``yes`` when the key appears in ``right``, else ``no``."""
    keys = right.select(F.col(right_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    joined = left.join(keys, left[left_key] == keys["__key"], "left")
    return joined.withColumn(flag, F.when(F.col("__key").isNotNull(), F.lit(yes)).otherwise(F.lit(no))) \
        .drop("__key")


def broadcast_checked(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else None.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even when
    the side turns out to be large.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return None


def broadcast_parts(small: DataFrame, by: str, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """``small`` in parts of about ``max_rows`` rows at most, each marked for broadcast.

    Rows with the same ``by`` value are in one part.  A join with each part
    leaves the other side where it is, however large ``small`` gets.
    """
    parts = max(1, -(-small.count() // max_rows))
    return [F.broadcast(small.where(F.pmod(F.xxhash64(by), F.lit(parts)) == part)) for part in range(parts)]


def join_low_cardinality(big: DataFrame, small: DataFrame, keys: list[tuple[str, str]],
                         residual: Column | None = None, max_rows: int = BROADCAST_MAX_ROWS,
                         salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner equi-join whose keys take very few values on the big side.

    Broadcasts ``small`` when its size is proven small; otherwise salts: big
    rows get a random bucket, small rows are replicated to every bucket, so a
    hot key is split over ``salt_buckets`` tasks.
    """
    shipped = broadcast_checked(small, max_rows)
    if shipped is not None:
        cond = reduce(lambda a, b: a & b, [big[l] == shipped[r] for l, r in keys])
        if residual is not None:
            cond = cond & residual
        return big.join(shipped, cond, "inner")
    # Deterministic salt (a hash of the row), so a retried task rebuilds the same buckets.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
    salted_big = big.withColumn("__salt", salt)
    salted_small = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = reduce(lambda a, b: a & b, [salted_big[l] == salted_small[r] for l, r in keys])
    cond = cond & (salted_big["__salt"] == salted_small["__salt"])
    if residual is not None:
        cond = cond & residual
    return salted_big.join(salted_small, cond, "inner").drop("__salt")
