"""Mix sources to target weights by Pareto order sampling.

The mix takes ``share`` times all words.  Sources share it by weight; a target
stops at ``most`` times the source's own words, and what is left over goes to
the others by weight until none is above.  A source whose target is 1.3 times
its size has every document once for certain, and a sample that holds the
remaining 0.3.

The sample ranks documents by random odds divided by inclusion odds and takes
the lowest ranks until the source's target is met, so its size is fixed (in
words) whatever the draw.  A document's inclusion odds are its source's, times
its preference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assay.llm.words import join_small, settle, uniform, word_count

#: Steps per factor of two in the first pass over the ranks, and steps within one of those in the second.
COARSE, FINE = 64, 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in order of code points, null last, take the weights in turn.
    """
    if not 0 < share <= most or min(weights) <= 0:
        raise ValueError("weights are positive, and the share is above 0 and at most the largest multiple of a source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("turn", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("weight", F.element_at(cycle, ((F.col("turn") - 1) % len(weights) + 1).cast("int"))) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most))) \
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
    # Sources reach their limit in order of limit / weight.  `level` is what a weight of 1 gets if all before this one have.
    full_first = W.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = full_first.rowsBetween(W.unboundedPreceding, -1)
    onward = full_first.rowsBetween(W.currentRow, W.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    reached = F.struct((F.col("limit") / F.col("weight")).alias("at"), "turn", "level")
    # The first source that keeps within its limit settles the level for itself and all after it.
    levels = sources.withColumn("level", level) \
        .withColumn("final", F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"), reached)).over(everything)["level"])
    return levels.select("source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target"))


def _place(size: Column, part: Column, seed: int) -> Column:
    """Log2 of a document's random odds over its inclusion odds; longer documents are preferred a little."""
    draw = uniform(F.col("doc_id"), seed)
    odds = part / (1 - part) * F.log2(size + 1)
    return F.log2(draw / (1 - draw)) - F.log2(odds)


def _up_to(rows: DataFrame, need: DataFrame, step: Column) -> DataFrame:
    """Per source the step in which its running size reaches ``need``, with what is still needed there."""
    steps = rows.groupBy("source", step.alias("step")).agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.partitionBy("source").orderBy("step"))
    reached = steps.withColumn("running", running).join(need, F.col("source").eqNullSafe(F.col("of"))) \
        .where(F.col("running") >= F.col("need")) \
        .groupBy("of").agg(F.min_by(F.struct("step", (F.col("need") - F.col("running") + F.col("size")).alias("need")), "step").alias("at"))
    return reached.select("of", F.col("at.step").alias("step"), F.col("at.need").alias("need"))


def plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """One row per source: ``of`` (the source), ``source_size``, ``target``, ``whole`` copies for certain, the sampled
    ``part`` of a copy, and ``last``, the highest rank that the sample takes.

    The rank at which the target is met is found from sums over coarse steps,
    then fine steps, then single documents, so a source of any size is summed
    by many tasks.
    """
    sizes = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    times = F.round(F.try_divide("target", "source_size"), 9)
    targets = settle(source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
                     .withColumn("whole", F.coalesce(F.floor(times), F.lit(0)))
                     .withColumn("part", F.coalesce(times - F.floor(times), F.lit(0.0))))
    sampled = targets.where("part > 0")
    ranked = join_small(sizes.where("size > 0"), sampled.select("of", "part"), F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "source", "size", (_place(F.col("size"), F.col("part"), seed) * COARSE).alias("place"))
    coarse, fine = F.floor("place"), F.floor((F.col("place") - F.floor("place")) * FINE)
    first = settle(_up_to(ranked, sampled.select("of", (F.col("part") * F.col("source_size")).alias("need")), coarse))
    inside = join_small(ranked, first.select("of", "step"), F.col("source").eqNullSafe(F.col("of")) & (coarse == F.col("step"))) \
        .select("doc_id", "source", "size", "place")
    second = settle(_up_to(inside, first.select("of", "need"), fine))
    # A document is taken if at least half of it still fits, so a source misses its target by half a document at most.
    running = F.sum("size").over(W.partitionBy("source").orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, W.currentRow))
    final = join_small(inside, second, F.col("source").eqNullSafe(F.col("of")) & (fine == F.col("step"))) \
        .withColumn("middle", running - F.col("size") / 2) \
        .groupBy("of").agg(F.max(F.when(F.col("middle") <= F.col("need"), F.col("place"))).alias("taken"), F.min("place").alias("from"))
    # Without a document taken in the last step, the sample ends just before it.
    ends = final.select(F.col("of").alias("for"), F.coalesce("taken", F.col("from") - 1e-9).alias("last"))
    return settle(targets.join(ends, F.col("of").eqNullSafe(F.col("for")), "left").drop("for"))


def copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its ``size`` in words, how many ``copies`` the mix takes, and its source's
    ``source_size`` and ``target``.

    Texts that are null or blank have size 0 and come in the source's certain
    copies alone; a source with no other texts has a target of 0 and no copies.  A null source is a source of its own, placed last.  Rows
    that repeat a ``doc_id`` are drawn alike.  An empty table gives an empty
    result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source",
                       word_count(F.col("text")).alias("size"))
    drawn = (F.col("size") > 0) & (F.col("part") > 0) & (_place(F.col("size"), F.col("part"), seed) * COARSE <= F.col("last"))
    planned = plan(docs, weights, share, most, seed)
    return join_small(rows, planned, F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc", "size", (F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("long")).alias("copies"), "source_size", "target")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed rows, with the columns of ``docs``: a document taken twice comes twice, one not taken not at all."""
    return copies(docs, weights, share, most, seed).where("copies > 0") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
