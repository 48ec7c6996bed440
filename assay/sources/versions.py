"""Tables that are written anew as a whole, and readers that switch to the newest complete version.

A version is a folder ``version=N`` below the table's root.  It counts once
Spark has marked it complete, so a reader never sees half a table, and a load
that was cut off is simply written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest complete version, or the newest one below a number; None if there is none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]
    return max((v for v in versions if below is None or v < below), default=None)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write the table's next state; an unfinished version of the same number is replaced."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={version}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table."""
    version = current_version(spark, root)
    if version is None:
        raise ValueError(f"no complete version of the table at {root}")
    return read_version(spark, root, version)
