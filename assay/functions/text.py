"""String and date helpers that keep source semantics on built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of an effective-dated validity range.
OPEN_END = "9999-12-31"

# White space as Python's str.isspace() sees it (Unicode white space plus the
# ASCII separators 0x1c-0x1f); Java's plain \s would miss e.g. no-break spaces.
WHITE_SPACE_CLASS = r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def zero_fill(column: str | Column, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer values are kept whole (``lpad`` would cut them)."""
    c = _c(column)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def strip_white(column: str | Column) -> Column:
    """Remove white space at both ends (tabs and no-break spaces too, unlike SQL ``trim``)."""
    pattern = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
    return F.regexp_replace(_c(column), pattern, "")


def tokens(column: str | Column) -> Column:
    """Maximal runs of non-white-space characters, as an array (no empty tokens)."""
    parts = F.split(_c(column), f"[{WHITE_SPACE_CLASS}]+")
    return F.filter(parts, lambda t: t != F.lit(""))


def utc_day_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of an instant's UTC calendar day, independent of the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).cast("string")


def month_start(day: str | Column, months: int = 0) -> Column:
    """First day of the month ``months`` away from the month of ``day``."""
    return F.add_months(F.trunc(_c(day), "month"), months)


def charindex(needle: str, column: str | Column) -> Column:
    """One-based position of ``needle`` in the value, 0 when absent."""
    return F.locate(needle, _c(column))


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column
