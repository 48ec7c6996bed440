"""Aggregations, key checks and high-water marks.

All of these are declarative aggregates, so Spark combines rows map-side
before the shuffle: a key holding a third of the rows costs one partial
aggregate per task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.functions.text import OPEN_END, utc_day_text


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` seen in more than one row."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")) \
        .where(F.col("__n") > 1).select(key)


def conflicting_keys(df: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys with more than one distinct non-null ``attr`` value."""
    pairs = df.where(F.col(attr).isNotNull()).select(key, attr).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)


def count_keys(df: DataFrame, keys: list[str]) -> Column:
    """Distinct key tuples, counting tuples with null members (nulls equal nulls)."""
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def count_by(df: DataFrame, keys: list[str], counted: str, alias: str) -> DataFrame:
    """Non-null count of ``counted`` per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(alias))


def high_water(df: DataFrame, column: str) -> DataFrame:
    """Raw maximum of a column, one row."""
    return df.agg(F.max(column).alias("high_water"))


def high_water_text(df: DataFrame, column: str) -> DataFrame:
    """Maximum of a column as text for the next extract.

    Instants become their UTC day ``yyyy-MM-dd``, dates their ISO text and
    integers their decimal digits; no rows or only nulls give null.
    """
    dtype = df.schema[column].dataType
    mark = F.max(F.col(column))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = utc_day_text(mark)
    elif isinstance(dtype, T.DateType):
        text = mark.cast("string")
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = mark.cast("string")
    else:
        text = mark.cast("string")
    return df.agg(text.alias("high_water")).select(F.lit(column).alias("column_name"), "high_water")


def last_load_date(df: DataFrame, column: str = "src_load_dt_bex") -> DataFrame:
    """Latest load date as ``yyyy-MM-dd`` text (null when every value is null)."""
    return df.agg(F.max(F.col(column)).cast("string").alias("last_load_date"))


def validity_marks(dim: DataFrame, effective: str = "effective_date", expiry: str = "expiration_date") -> DataFrame:
    """Latest effective date and latest expiry other than the open end."""
    open_end = F.lit(OPEN_END).cast("date")
    return dim.agg(F.max(F.col(effective)).alias("latest_effective"),
                   F.max(F.when(F.col(expiry) != open_end, F.col(expiry))).alias("latest_expiry"))


def previous_period(period: int) -> int:
    """The fiscal period before ``yyyyPP``; period 01 wraps to 12 of the prior year."""
    year, pp = divmod(period, 100)
    return (year - 1) * 100 + 12 if pp <= 1 else year * 100 + pp - 1


def fiscal_high_water(df: DataFrame, column: str = "dttm_stamp_sec", stored_period: int | None = None,
                      year_col: str = "fiscal_yr", period_col: str = "accntng_prd") -> DataFrame:
    """Ledger mark with period roll-back, in one pass over the ledger.

    ``latest_period`` is the newest ``year*100 + period`` among lines where the
    column is set.  When a stored period is older than that, the mark is the
    column's maximum within the period before the stored one; otherwise it is
    the overall maximum.  Both candidates come from the same aggregate.
    """
    period = (F.col(year_col) * 100 + F.col(period_col)).cast("int")
    present = F.col(column).isNotNull()
    aggs = [F.max(F.when(present, period)).alias("latest_period"), F.max(F.col(column)).alias("__all")]
    if stored_period is not None:
        aggs.append(F.max(F.when(period == F.lit(previous_period(stored_period)), F.col(column))).alias("__prev"))
    marks = df.agg(*aggs)
    if stored_period is None:
        chosen = F.col("__all")
    else:
        chosen = F.when(F.lit(stored_period) < F.col("latest_period"), F.col("__prev")).otherwise(F.col("__all"))
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = utc_day_text(chosen)
    else:
        text = chosen.cast("string")
    return marks.select("latest_period", text.alias("high_water"))


def latest_version(changes: DataFrame, version_col: str = "_commit_version") -> DataFrame:
    """Newest change version present (null for an empty change table)."""
    return changes.agg(F.max(F.col(version_col)).alias("latest_version"))
