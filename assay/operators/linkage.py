"""Fuzzy record linkage between two name columns.

``best_matches`` is exact over all pairs without materialising them: distinct
names are hashed into blocks of bounded size, every (left block, right block)
combination becomes one group of ``applyInPandas``, which scores the block
pair as a numpy matrix and emits only each left name's best right name in
that block.  A final partial aggregate keeps the best over all blocks.  Names
that occur on both sides are joined instead of scored.  Rows
shuffled grow as n*m/block, memory per task stays bounded by the block size.

``blocked_matches`` scores only pairs that share a token; the names of a very
common token are split over groups of bounded size too.

``accept`` adds token Jaccard after optional block-word removal and applies
the thresholds.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from assay.functions.similarity import score_matrix, score_pairs
from assay.functions.text import tokens

DEFAULT_BLOCK = 1024
# Tasks that share the block pairs; each scores its pairs one after another.
MOST_TASKS = 4096
# Different names score below 1 after rounding unless they are far longer than this.
LONGEST_EXACT = 100_000
JACCARD_THRESHOLD = 0.25
SCORE_THRESHOLD = 0.85
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def normalise(column: str):
    """Keep ASCII letters, digits and white space; strip spaces at the ends; lower-case."""
    return F.lower(F.trim(F.regexp_replace(F.col(column), r"[^a-zA-Z0-9\x20\x09-\x0D]", "")))


def _scored(names: list[str]) -> list[str]:
    """Names as they are scored: without any white space at the ends."""
    return [name.strip(WHITE_SPACE) for name in names]


def _scored_form(column: str) -> Column:
    """The same as a column."""
    return F.btrim(F.col(column), F.lit(WHITE_SPACE))


@F.pandas_udf(DoubleType())
def name_score(left: pd.Series, right: pd.Series) -> pd.Series:
    """The similarity of each normalised name to the one beside it; null if either is null."""
    both = left.notna() & right.notna()
    scores = pd.Series(index=left.index, dtype="float64")
    scores[both] = score_pairs(_scored(left[both].tolist()), _scored(right[both].tolist()))
    return scores


def distinct_names(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-null raw values with their normalised form (``<alias>_name``, ``<alias>_clean``)."""
    names = df.where(F.col(column).isNotNull()).select(F.col(column).alias(f"{alias}_name")).distinct()
    return names.withColumn(f"{alias}_clean", normalise(f"{alias}_name"))


BLOCK_RESULT = "left_clean string, right_clean string, right_name string, jaro_winkler double"


def _score_block(pdf: pd.DataFrame) -> pd.DataFrame:
    left = pdf.loc[pdf["side"] == 0, "clean"].tolist()
    right_rows = pdf.loc[pdf["side"] == 1, ["clean", "name"]].sort_values("name", kind="stable")
    if not left or right_rows.empty:
        return pd.DataFrame(columns=["left_clean", "right_clean", "right_name", "jaro_winkler"], dtype=object)
    scores = score_matrix(_scored(left), _scored(right_rows["clean"].tolist()))
    best = scores.argmax(axis=1)  # first maximum = smallest raw right name among ties
    return pd.DataFrame({
        "left_clean": left,
        "right_clean": right_rows["clean"].to_numpy()[best],
        "right_name": right_rows["name"].to_numpy()[best],
        "jaro_winkler": scores[range(len(left)), best],
    })


def best_matches(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For every distinct left value, the right value with the highest score over all pairs.

    Ties go to the smaller raw right value.  Columns: left_name, right_name,
    left_clean, right_clean, jaro_winkler.
    """
    lefts = distinct_names(left, left_col, "left")
    rights = distinct_names(right, right_col, "right")
    # Raw right values with the same clean form score alike; only the smallest can win a tie.
    right_reps = rights.groupBy("right_clean").agg(F.min("right_name").alias("right_name"))
    # A name that the right side has too scores 1 with it and less with all others, so only the rest are compared.
    same = right_reps.groupBy(_scored_form("right_clean").alias("form")).agg(
        F.min_by(F.struct("right_name", "right_clean", F.lit(1.0).alias("jaro_winkler")), "right_name").alias("b")) \
        .where(F.length("form").between(1, LONGEST_EXACT))
    forms = lefts.select("left_clean").distinct().withColumn("form", _scored_form("left_clean"))
    left_cleans = forms.join(same, "form", "left_anti")
    n_left_blocks = max(1, math.ceil(left_cleans.count() / block_size))
    n_right_blocks = max(1, math.ceil(right_reps.count() / block_size))
    lb = F.pmod(F.xxhash64("left_clean"), F.lit(n_left_blocks))
    rb = F.pmod(F.xxhash64("right_clean"), F.lit(n_right_blocks))
    left_side = left_cleans.select(
        lb.alias("lb"), F.explode(F.sequence(F.lit(0), F.lit(n_right_blocks - 1))).alias("rb"),
        F.lit(0).alias("side"), F.col("left_clean").alias("clean"), F.lit(None).cast("string").alias("name"))
    right_side = right_reps.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_left_blocks - 1))).alias("lb"), rb.alias("rb"),
        F.lit(1).alias("side"), F.col("right_clean").alias("clean"), F.col("right_name").alias("name"))
    # Scoring is CPU-bound while the rows are few bytes, so adaptive execution would merge the
    # shuffle into a handful of tasks; a repartition with an explicit count prevents that and
    # already clusters the rows the way the grouping needs them.
    cells = left_side.unionByName(right_side).repartition(min(n_left_blocks * n_right_blocks, MOST_TASKS), "lb", "rb")
    per_block = cells.groupBy("lb", "rb").applyInPandas(_score_block, BLOCK_RESULT)
    best = per_block.groupBy("left_clean").agg(
        F.min_by(F.struct("right_name", "right_clean", "jaro_winkler"),
                 F.struct((-F.col("jaro_winkler")).alias("s"), F.col("right_name").alias("n"))).alias("b")) \
        .unionByName(forms.join(same, "form").select("left_clean", "b"))
    return lefts.join(best, "left_clean").select(
        "left_name", F.col("b.right_name").alias("right_name"), "left_clean",
        F.col("b.right_clean").alias("right_clean"), F.col("b.jaro_winkler").alias("jaro_winkler"))


def remove_words(column, words: list[str]):
    """Remove whole-word occurrences of ``words`` (lower-cased, literal), leaving surrounding spaces."""
    words = [w.lower() for w in words if w]
    if not words:
        return column
    pattern = r"\b(" + "|".join(re.escape(w) for w in words) + r")\b"
    return F.regexp_replace(column, pattern, "")


def jaccard(a, b):
    """Distinct shared tokens over all distinct tokens, 0 when neither has a token, 6 decimals."""
    ta, tb = F.array_distinct(tokens(a)), F.array_distinct(tokens(b))
    union = F.size(F.array_union(ta, tb))
    shared = F.size(F.array_intersect(ta, tb))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.round(shared / union, 6))


def accept(best: DataFrame, block_words: list[str] | None = None, jaccard_threshold: float = JACCARD_THRESHOLD,
           score_threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Keep best pairs with jaccard > 0 and (jaccard >= threshold or score >= threshold).

    Block words are removed from both clean names after ranking; a rejected
    winner is not replaced by the runner-up.
    """
    words = list(block_words or [])
    cleaned = best.withColumns({"left_clean": remove_words(F.col("left_clean"), words),
                                "right_clean": remove_words(F.col("right_clean"), words)})
    scored = cleaned.withColumn("jaccard", jaccard(F.col("left_clean"), F.col("right_clean")))
    return scored.where(agrees(jaccard_threshold, score_threshold))


def agrees(jaccard_threshold: float = JACCARD_THRESHOLD, score_threshold: float = SCORE_THRESHOLD) -> Column:
    """Whether a scored pair shares a token and reaches either threshold."""
    return (F.col("jaccard") > 0) & ((F.col("jaccard") >= jaccard_threshold) | (F.col("jaro_winkler") >= score_threshold))


def blocked_matches(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """For every distinct left value, the highest-scoring right value among those that share a token with it.

    However common a token is, all its names are scored: they are dealt to
    blocks, and every left block meets every right block of the token in a
    group of its own.  Left names that share no token are absent.
    """
    lefts = distinct_names(left, left_col, "left")
    rights = distinct_names(right, right_col, "right")
    right_reps = rights.groupBy("right_clean").agg(F.min("right_name").alias("name"))
    sides = lefts.select(F.lit(0).alias("side"), F.col("left_clean").alias("clean"), F.lit(None).cast("string").alias("name")).distinct() \
        .unionByName(right_reps.select(F.lit(1).alias("side"), F.col("right_clean").alias("clean"), "name"))
    named = sides.select("*", F.explode(F.array_distinct(tokens(F.col("clean")))).alias("token"))
    blocks = [F.ceil(F.count_if(F.col("side") == side) / block_size).cast("int").alias(f"blocks_{side}") for side in (0, 1)]
    shared = named.groupBy("token").agg(*blocks).where("blocks_0 > 0 and blocks_1 > 0")
    own, other = (F.when(F.col("side") == 0, F.col(a)).otherwise(F.col(b)) for a, b in (("blocks_0", "blocks_1"), ("blocks_1", "blocks_0")))
    dealt = named.join(shared, "token").withColumn("own", F.pmod(F.xxhash64("clean"), own).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    is_left = F.col("side") == 0
    # An explicit count keeps adaptive execution from merging these few bytes of costly work into one task.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = dealt.withColumns({"lb": F.when(is_left, F.col("own")).otherwise(F.col("other")),
                                "rb": F.when(is_left, F.col("other")).otherwise(F.col("own"))})
    cells = placed.repartition(tasks, "token", "lb", "rb").groupBy("token", "lb", "rb") \
        .agg(F.collect_list(F.when(is_left, F.col("clean"))).alias("lefts"),
             F.collect_list(F.when(~is_left, F.struct("name", "clean"))).alias("rights")) \
        .where((F.size("lefts") > 0) & (F.size("rights") > 0)).select("lefts", F.array_sort("rights").alias("rights"))
    best = cells.mapInPandas(_score_cells, BLOCK_RESULT).groupBy("left_clean").agg(
        F.min_by(F.struct("right_name", "right_clean", "jaro_winkler"),
                 F.struct((-F.col("jaro_winkler")).alias("s"), F.col("right_name").alias("n"))).alias("b"))
    return lefts.join(best, "left_clean").select(
        "left_name", F.col("b.right_name").alias("right_name"), "left_clean",
        F.col("b.right_clean").alias("right_clean"), F.col("b.jaro_winkler").alias("jaro_winkler"))


def _score_cells(batches):
    for batch in batches:
        for lefts, rights in zip(batch["lefts"], batch["rights"]):
            names = [r["clean"] for r in rights]
            scores = score_matrix(_scored(lefts), _scored(names))
            best = scores.argmax(axis=1)  # first maximum = smallest raw right name among ties
            yield pd.DataFrame({"left_clean": lefts, "right_clean": [names[i] for i in best],
                                "right_name": [rights[i]["name"] for i in best], "jaro_winkler": scores[range(len(best)), best]})
