"""Row changes on immutable tables: each operator returns the next table state.

Updates, deletes and merges become one ``select``/join over the old state, so
the caller writes the result to a new location.  Change application and
type-2 history reduce each key with partial aggregates (``max_by``/``min_by``)
before anything is ordered, so a hot key never becomes one oversized group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.text import OPEN_END


def update_where(df: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """Conditional update; every assignment sees the old row, a null condition keeps it."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select([
        (F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c)) for c in df.columns
    ])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where the condition is true; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def delete_matching(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """``DELETE ... WHERE EXISTS``: drop rows with a match in ``other``."""
    return df.join(other, on, "left_anti")


class DuplicateSourceError(ValueError):
    """A merge found more than one source row for a target row."""


def one_row_per_key(source: DataFrame, on: list[str], order_by: Column | None = None,
                    fail_on_duplicates: bool = True) -> DataFrame:
    """Reduce ``source`` to one row per key.

    With ``order_by`` the row with the smallest ordering value wins.  Without
    it, a repeated key raises unless ``fail_on_duplicates`` is off, in which
    case the source is returned as is.
    """
    payload = [c for c in source.columns if c not in on]
    if order_by is not None:
        if not payload:
            return source.select(*on).distinct()
        reduced = source.groupBy(*on).agg(F.min_by(F.struct(*payload), order_by).alias("__row"))
        return reduced.select(*on, *[F.col(f"__row.{c}").alias(c) for c in payload])
    if fail_on_duplicates:
        repeated = source.groupBy(*on).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise DuplicateSourceError(f"more than one source row per key {on}; give a tie-breaker")
    return source


def merge_update(target: DataFrame, source: DataFrame, on: list[str], sets: dict[str, str],
                 cond: Column | None = None, order_by: Column | None = None,
                 fail_on_duplicates: bool = True) -> DataFrame:
    """``MERGE ... WHEN MATCHED [AND cond] THEN UPDATE``; never inserts, deletes or multiplies rows.

    ``sets`` maps a target column to a source column.  ``cond`` may refer to
    target columns by name and to source columns as ``__src_<name>``.
    """
    src = one_row_per_key(source, on, order_by, fail_on_duplicates)
    renamed = src.select(*on, *[F.col(c).alias(f"__src_{c}") for c in src.columns if c not in on],
                         F.lit(True).alias("__matched"))
    joined = target.join(renamed, on, "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    if cond is not None:
        hit = hit & F.coalesce(cond, F.lit(False))
    return joined.select([
        (F.when(hit, F.col(f"__src_{sets[c]}")).otherwise(F.col(c)).alias(c) if c in sets else F.col(c))
        for c in target.columns
    ])


def backfill(target: DataFrame, source: DataFrame, target_key: str, source_key: str, column: str,
             source_column: str) -> DataFrame:
    """Fill nulls of ``column`` from ``source`` (one source value per key: the smallest)."""
    values = source.where(F.col(source_key).isNotNull()).groupBy(source_key) \
        .agg(F.min(source_column).alias("__fill"))
    joined = target.join(values, target[target_key] == values[source_key], "left")
    return joined.select([
        (F.coalesce(F.col(c), F.col("__fill")).alias(c) if c == column else target[c]) for c in target.columns
    ])


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Newest row per key by ``order`` (ascending), reduced with a partial aggregate."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("__row"))
    return reduced.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload])


def latest_changes(changes: DataFrame, key: Column, order: list[Column | str], op: Column, values: list[str],
                   key_name: str = "cust_acct_id", accepted_ops=("I", "U", "D")) -> DataFrame:
    """The latest accepted change of each key, deletes included, with its operation as ``__op``."""
    scoped = changes.where(op.isin(list(accepted_ops))).select(
        key.alias(key_name), op.alias("__op"), F.struct(*order).alias("__ord"),
        *[v for v in values if v != key_name])
    payload = ["__op"] + [v for v in values if v != key_name]
    reduced = scoped.groupBy(key_name).agg(F.max_by(F.struct(*payload), F.col("__ord")).alias("__row"))
    return reduced.select(key_name, *[f"__row.{v}" for v in payload])


def upsert(changes: DataFrame, key: Column, order: list[Column | str], op: Column, values: list[str],
           key_name: str = "cust_acct_id", delete_code: str = "D",
           accepted_ops=("I", "U", "D")) -> DataFrame:
    """Apply a change stream to an empty table: the latest change per key wins, deletes remove.

    Rows whose operation is not accepted are ignored; pre-images play no part.
    Applying the same changes twice yields the same table.
    """
    latest = latest_changes(changes, key, order, op, values, key_name, accepted_ops)
    return latest.where(F.col("__op") != F.lit(delete_code)).drop("__op")


def build_scd2(changes: DataFrame, key: Column, day: Column, order: list[Column | str], op: Column,
               tracked: list[str], key_name: str = "cust_acct_id", delete_code: str = "D") -> DataFrame:
    """Type-2 history from a change stream.

    Per key and day only the last change counts (a partial aggregate, so a
    key's rows shrink to at most one per calendar day before any window).  An
    insert/update opens a version when none is open or its tracked values
    differ from the open one; a delete closes the open version.  Versions end
    at the next version's start or the delete's day; open ones at 9999-12-31.
    """
    daily = changes.select(key.alias(key_name), day.alias("__day"), op.alias("__op"),
                           F.struct(*order).alias("__ord"), *[F.col(c) for c in tracked]) \
        .groupBy(key_name, "__day") \
        .agg(F.max_by(F.struct("__op", *tracked), F.col("__ord")).alias("__row")) \
        .select(key_name, "__day", *[F.col(f"__row.{c}").alias(c) for c in ["__op", *tracked]])
    by_day = Window.partitionBy(key_name).orderBy("__day")
    is_delete = F.col("__op") == F.lit(delete_code)
    prev_op = F.lag("__op").over(by_day)
    same_as_prev = reduce(lambda a, b: a & b,
                          [F.lag(c).over(by_day).eqNullSafe(F.col(c)) for c in tracked])
    opens = ~is_delete & (prev_op.isNull() | (prev_op == F.lit(delete_code)) | ~same_as_prev)
    events = daily.withColumn("__opens", opens).where(F.col("__opens") | is_delete)
    ends = F.lead("__day").over(Window.partitionBy(key_name).orderBy("__day"))
    versions = events.withColumn("__end", ends).where(F.col("__opens"))
    numbered = versions.withColumn("obj_vrs", F.row_number().over(
        Window.partitionBy(key_name).orderBy("__day")).cast("int"))
    expiry = F.coalesce(F.col("__end"), F.lit(OPEN_END).cast("date"))
    return numbered.select(
        key_name, "obj_vrs", *tracked, F.col("__day").alias("effective_date"), expiry.alias("expiration_date"),
        F.when(expiry == F.lit(OPEN_END).cast("date"), F.lit("Y")).otherwise(F.lit("N")).alias("curr_flg"))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, values: list[str],
                   change_col: str = "_change_type") -> DataFrame:
    """Row-level change feed between two keyed states (null equals null).

    Emits ``insert`` (new only), ``delete`` (old only), and for changed keys an
    ``update_preimage`` (old values) plus ``update_postimage`` (new values).
    """
    o = old.select(key, F.struct(*values).alias("__old"))
    n = new.select(key, F.struct(*values).alias("__new"))
    joined = o.join(n, key, "full_outer")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(f"__old.{v}").eqNullSafe(F.col(f"__new.{v}")) for v in values])
    kinds = (F.when(F.col("__old").isNull(), F.array(F.lit("insert")))
             .when(F.col("__new").isNull(), F.array(F.lit("delete")))
             .when(changed, F.array(F.lit("update_preimage"), F.lit("update_postimage")))
             .otherwise(F.array().cast("array<string>")))
    exploded = joined.select(key, "__old", "__new", F.explode(kinds).alias(change_col))
    image = F.when(F.col(change_col).isin("insert", "update_postimage"), F.col("__new")).otherwise(F.col("__old"))
    return exploded.select(key, *[image[v].alias(v) for v in values], change_col)


def apply_changes(old: DataFrame, changes: DataFrame, key: str, values: list[str],
                  change_col: str = "_change_type") -> DataFrame:
    """Apply a feed from ``diff_snapshots`` to ``old``: the inverse, used to check it."""
    touched = changes.select(key).distinct()
    kept = old.join(touched, key, "left_anti").select(key, *values)
    added = changes.where(F.col(change_col).isin("insert", "update_postimage")).select(key, *values)
    return kept.unionByName(added)
