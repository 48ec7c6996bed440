"""Data-quality checks, fingerprints, quarantine and deduplication.

Rules are named SQL predicates over a row (``QualityRule``).  Checking adds
``dq_details`` (names of failed rules, in rule order) and
``dq_record_status``; a rule whose predicate is null counts as failed.  Valid
and invalid rows are two filters of the same checked frame, so every row lands
in exactly one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID = "valid"
INVALID = "invalid"


@dataclass(frozen=True)
class QualityRule:
    name: str
    predicate: str  # SQL boolean expression; true means the row passes

    def column(self) -> Column:
        return F.expr(self.predicate)


# Default rules of the account-change feed.
ACCOUNT_FEED_RULES = (
    QualityRule("id_present", "length(trim(cust_acct_id)) > 0"),
    QualityRule("amount_numeric", "sales_amt IS NULL OR sales_amt RLIKE '^-?[0-9]+(\\\\.[0-9]+)?\\\\z'"),
    QualityRule("date_valid",
                "changed_on RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z' AND try_to_date(changed_on, 'yyyy-MM-dd') IS NOT NULL"),
)


def check_quality(df: DataFrame, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Add ``dq_details`` (failed rule names) and ``dq_record_status`` (valid/invalid)."""
    failed = ", ".join(f"if(coalesce({r.predicate}, false), null, '{r.name}')" for r in rules)
    details = F.expr(f"array_compact(array({failed}))" if rules else "cast(array() as array<string>)")
    return df.withColumn("dq_details", details) \
        .withColumn("dq_record_status", F.expr(f"if(size(dq_details) = 0, '{VALID}', '{INVALID}')"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the quality columns, invalid rows with them)."""
    valid = checked.where(F.col("dq_record_status") == VALID).drop("dq_details", "dq_record_status")
    invalid = checked.where(F.col("dq_record_status") == INVALID)
    return valid, invalid


def fingerprint(columns: list[str], delimiter: str | None = None) -> Column:
    """Lower-case hex MD5 of the values in order, null written as ``null``.

    The default joins values with no separator, as the source does, so
    ('ab', 'c') and ('a', 'bc') collide; pass a delimiter for a safer digest.
    """
    parts = ", ".join(f"coalesce(cast(`{c}` as string), 'null')" for c in columns)
    return F.md5(F.array_join(F.expr(f"array({parts})"), delimiter or ""))


def dedupe(df: DataFrame, columns: list[str], survivor_order: list[Column], carry: list[str]) -> DataFrame:
    """One row per distinct ``columns`` (nulls equal); ``carry`` columns come from
    the row with the smallest ``survivor_order``.  A partial aggregate, so
    repeated rows collapse map-side before the shuffle."""
    reduced = df.groupBy(*columns).agg(F.min_by(F.struct(*carry), F.struct(*survivor_order)).alias("__row"))
    return reduced.select(*columns, *[f"__row.{c}" for c in carry])


def quality_summary(checked: DataFrame, rules=ACCOUNT_FEED_RULES) -> DataFrame:
    """Counts per outcome: valid, invalid, and failures per rule (zeros included).

    One aggregate over the checked rows produces every count; the result is
    unpivoted into one row per outcome.
    """
    aggs = [F.count_if(F.col("dq_record_status") == VALID).alias(VALID),
            F.count_if(F.col("dq_record_status") == INVALID).alias(INVALID)]
    aggs += [F.count_if(F.array_contains("dq_details", r.name)).alias(r.name) for r in rules]
    totals = checked.agg(*aggs)
    names = [VALID, INVALID] + [r.name for r in rules]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("outcome"), F.col(f"`{n}`").cast("bigint").alias("row_count"))
                                  for n in names]))
    return totals.select(stacked.alias("s")).select("s.outcome", "s.row_count")
