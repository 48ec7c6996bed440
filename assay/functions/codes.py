"""Column expressions for the compliance vocabulary.

All codes are strings and are compared exactly: no trimming, no casting.
Predicates follow SQL three-valued logic, so a null tested value makes the
predicate null and ``where`` drops the row, which is what the reports intend.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account classes of the two programmes: WAC is class 003, PHS is 004 or 005.
WAC_CLASS = "003"
PHS_CLASSES = ("004", "005")
PROGRAMME_CLASSES = ("003", "004", "005")
# Chain code of accounts that are out of scope for every live-account report.
EXCLUDED_CHAIN = "989"
# Entity types that make a covered entity an expansion entity.
EXPANSION_ENTITY_TYPES = ("RRC", "SCH", "CAN", "CAH")


def col(name: str) -> Column:
    return F.col(name)


def is_active(status: str | Column = "status") -> Column:
    """Upper-cased status equals ACTIVE (no trimming: trailing blanks fail)."""
    return F.upper(_c(status)) == F.lit("ACTIVE")


def is_live(status: str | Column = "status", chain: str | Column = "cust_chn_id") -> Column:
    """ACTIVE and not in the excluded chain."""
    return is_active(status) & (_c(chain) != F.lit(EXCLUDED_CHAIN))


def in_codes(column: str | Column, codes) -> Column:
    return _c(column).isin(list(codes))


def not_in_codes(column: str | Column, codes) -> Column:
    """SQL ``NOT IN``: null input gives null, which drops the row."""
    return ~_c(column).isin(list(codes))


def expansion_flag(entity_type: str | Column = "entity_type") -> Column:
    """'Y' for expansion entity types, else 'N' (null included)."""
    return F.when(_c(entity_type).isin(list(EXPANSION_ENTITY_TYPES)), F.lit("Y")).otherwise(F.lit("N"))


def yes_no_flag(flag: str | Column) -> Column:
    """'Y' when the flag is exactly 'Y', else 'N' (null included)."""
    return F.when(_c(flag) == F.lit("Y"), F.lit("Y")).otherwise(F.lit("N"))


def participation_flag(flag: str | Column = "pvp_participation_flag") -> Column:
    """Upper-cased participation flag with 'TRUE' replaced by 'Y'."""
    return F.replace(F.upper(_c(flag)), F.lit("TRUE"), F.lit("Y"))


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column
