"""What the text operators share: words, shingles and one-off copies of intermediate rows.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  ``bytes.split()`` and
``WORD_PATTERN`` agree on that for UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.session import checkpoint_root

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Letters that ``lower_ascii`` changes; other letters keep their case.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def word_list(text: str | None, lower: bool = True) -> list[bytes]:
    """The UTF-8 words of a text, A-Z in lower case unless told otherwise; none for null."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hash_share(key: Column, parts: int) -> Column:
    """CRC-32 of the key as text, modulo ``parts``: a stable split into folds."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def settle(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def uniform(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the key and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12).cast("double") + 0.5) * F.lit(2.0 ** -52)


def join_small(rows: DataFrame, small: DataFrame, on: Column, how: str = "inner", most: int = 200_000) -> DataFrame:
    """Join with a settled table that is expected to be small.

    Up to ``most`` rows it is broadcast, so wide rows stay where they are; a
    larger one is left to Spark's own choice of join.
    """
    return rows.join(F.broadcast(small) if small.count() <= most else small, on, how)


def draw(rows: DataFrame, most: int, seed: int = 1) -> DataFrame:
    """About ``most`` of the rows, drawn at random; all of them if there are no more."""
    n = rows.count()
    return rows if n <= most else rows.where(F.rand(seed) < most / n)
