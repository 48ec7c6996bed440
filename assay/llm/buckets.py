"""Bring the rows of a bucket together in groups of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(rows: DataFrame, bucket: Sequence[str], member: str, block: int) -> DataFrame:
    """Groups ``(i, j, members)`` in which every two members of each bucket meet at least once.

    Buckets with one row are left out.  A bucket of more than ``block`` rows
    is dealt to blocks by a hash of ``member``, and every two of its blocks
    form a group, so that no group holds much more than two blocks however
    large the bucket is.
    """
    keys = list(bucket)
    shared = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    dealt = rows.join(shared, keys).withColumn("blocks", F.ceil(F.col("n") / block).cast("int")) \
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.groupBy(*keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")) \
        .agg(F.collect_list(member).alias("members"))
