"""Named input tables.

``Tables`` hands out one DataFrame per logical table, read lazily from a base
folder of Parquet files (``<base>/<name>.parquet``) or from the session
catalog.  Reads are plain scans, so Catalyst prunes columns and pushes filters
into the Parquet reader for every report built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Tables:
    """Lazy accessor: ``Tables(spark, base).accounts`` is the accounts table.

    ``overrides`` replaces individual tables with DataFrames the caller already
    holds, e.g. an account master produced by an earlier step, so reports can
    be chained without writing intermediates.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, catalog_db: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        if base is None and catalog_db is None and not overrides:
            raise ValueError("give a base folder, a catalog database or DataFrames")
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self.catalog_db = catalog_db
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            if self.base is not None:
                frame = self.spark.read.parquet(f"{self.base}/{name}.parquet")
            else:
                frame = self.spark.table(f"{self.catalog_db}.{name}")
            self._frames[name] = frame
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy where the named tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, self.catalog_db, merged)

    def derived(self, name: str, build) -> DataFrame:
        """A report other reports build on: the table given under ``name`` if any, else ``build(self)``.

        The report refresh writes such shared reports once and hands them back
        as tables, so the reports that follow read them instead of recomputing
        the same joins.
        """
        frame = self._frames.get(name)
        return frame if frame is not None else build(self)

    def ref_list(self, list_name: str) -> DataFrame:
        """Rows of one uploaded list from ``ref_lists`` (filter reaches the scan)."""
        return self.table("ref_lists").where(F.col("list_name") == F.lit(list_name))
