"""Writers: full refresh, append, views and table creation.

Plain Parquet tables cannot be updated in place, so every "update" in this
package produces the next table state, and writers put it at a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name; columns the frame lacks become typed nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh of a report table (the truncate-then-insert of the source)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, schema: T.StructType | None = None,
           partition_by: list[str] | None = None) -> None:
    """Append rows; with a schema, columns are matched by name and missing ones are null."""
    if schema is not None:
        df = align(df, schema)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (replay-safe batch writes)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under a name for downstream SQL steps."""
    df.createOrReplaceTempView(name)
    return df


def copy_table(spark: SparkSession, source: str, target_path: str) -> None:
    """Create-or-replace ``target`` as a copy of ``source`` (catalog name)."""
    spark.table(source).write.mode("overwrite").parquet(target_path)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                 file_format: str = "parquet") -> DataFrame:
    """Register an (empty) external table with a declared schema, if absent."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    kwargs = {"source": file_format, "schema": schema}
    if location:
        kwargs["path"] = location
    return spark.catalog.createTable(name, **kwargs)
