"""Pack tokenized documents into sequences of a fixed length by patterns of lengths.

1. Only documents longer than a sequence are cut; their first piece takes what
   doesn't fill a whole one.
2. The pieces' lengths are counted.  There are no more lengths than tokens in
   a sequence, however many documents.
3. Patterns of two or three lengths that fill a sequence exactly are repeated
   as often as a non-negative least-squares fit to those counts says, rounded
   down.
4. What is left is packed by best fit, one pattern at a time: the longest piece
   left, then always the longest that still fits, repeated while pieces last.
5. Each piece has a number among those of its length, and takes the place that
   the patterns have for that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zlib
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assay.llm.vocabulary import byte_bpe
from assay.llm.words import join_small, settle
from assay.session import scratch_dir

#: Steps of the least-squares fit, and how many patterns of three it weighs; more are thinned out evenly.
STEPS, PATTERNS = 200, 1 << 15


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """``(n, 3)``: all ways to fill a sequence with two or three of the given lengths, longest first; 0 for no third."""
    known = np.zeros(size + 1, dtype=bool)
    known[lengths] = True
    known[0] = True
    a, b = (side.ravel() for side in np.meshgrid(lengths, lengths, indexing="ij"))
    c = size - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[known[c]]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to repeat each pattern so that their lengths come nearest to ``counts`` in least squares; none below 0."""
    goal = counts.astype(float)
    goal[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        found = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        found[0] = 0  # no third length
        return found

    repeats = ahead = np.zeros(len(patterns))
    # The steepest slope is bounded by the pattern that shares its lengths with the most others.
    shared = np.bincount(patterns.ravel(), minlength=len(counts))
    shared[0] = 0
    rate, pace = 1 / max(shared[patterns].sum(axis=1).max(initial=1), 1), 1.0
    for _ in range(steps):  # accelerated projected gradient
        rest = used(ahead) - goal
        rest[0] = 0
        moved = np.maximum(ahead - rate * rest[patterns].sum(axis=1), 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, repeats, pace = moved + (pace - 1) / following * (moved - repeats), moved, following
    return repeats


def plan(counts: np.ndarray) -> np.ndarray:
    """``(length, first, sequence, offset, together)`` rows that place all pieces; ``counts[n]`` is the number of pieces of length n.

    The pieces of ``length`` from number ``first`` on go into sequences from
    ``sequence`` on, ``together`` of them in each, at ``offset`` and behind it.
    """
    size, left, placed, sequences = len(counts) - 1, counts.astype(np.int64).copy(), [], 0
    used = np.zeros_like(left)

    def repeat(pattern: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, together in pattern:
            placed.append((length, used[length], sequences, offset, together))
            used[length] += together * times
            left[length] -= together * times
            offset += together * length
        sequences += times

    patterns = exact_patterns(np.flatnonzero(left[:size]), size)
    pairs, triples = patterns[patterns[:, 2] == 0], patterns[patterns[:, 2] > 0]
    if len(triples) > PATTERNS:
        triples = triples[np.linspace(0, len(triples) - 1, PATTERNS).astype(int)]
    patterns = np.concatenate([pairs, triples])
    repeats = np.floor(fit_repeats(patterns, left[:size]) + 1e-6).astype(np.int64)
    for at in np.flatnonzero(repeats):
        lengths, together = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        times = min(int(repeats[at]), int((left[lengths] // together).min()))
        if times:
            repeat(list(zip(lengths.tolist(), together.tolist())), times)
    while left.any():
        pattern, room = [], size
        while room:
            fitting = np.flatnonzero(left[: room + 1])
            fitting = fitting[fitting < (pattern[-1][0] if pattern else size + 1)]
            if not len(fitting):
                break
            length = int(fitting[-1])
            pattern.append((length, min(room // length, int(left[length]))))
            room -= length * pattern[-1][1]
        repeat(pattern, min(int(left[length]) // together for length, together in pattern))
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def cut(docs: DataFrame, vocabulary: str, size: int, end: int) -> DataFrame:
    """The pieces of all documents with ``part``, the task that cut them, and ``number``, the place among those of that length there."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, met = byte_bpe(vocabulary)[0], np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*model.encode(text or "", allowed_special="all"), end], dtype="<u4")
                starts = [0, *range((len(ids) - 1) % size + 1, len(ids), size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes()), met[stop - start]))
                    met[stop - start] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "number"])

    kind, folder = docs.schema["doc_id"].dataType.simpleString(), scratch_dir(docs.sparkSession, "pieces")
    docs.select("doc_id", "text").mapInPandas(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, number long") \
        .withColumn("part", F.spark_partition_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _place(slots: np.ndarray, length: pd.Series, number: pd.Series) -> pd.DataFrame:
    keys = slots[:, 0] << 44 | slots[:, 1]
    slot = slots[np.searchsorted(keys, length.to_numpy() << 44 | number.to_numpy(), side="right") - 1]
    turn, beside = np.divmod(number.to_numpy() - slot[:, 1], slot[:, 4])
    return pd.DataFrame({"sequence_id": slot[:, 2] + turn, "offset": slot[:, 3] + beside * slot[:, 0]})


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: where each piece of each document goes.

    Documents are the ids of a byte-level BPE, a special token's string giving
    its id, then the id ``end``.  A null text is an empty one.  Repeated rows
    are packed each.  An empty table gives an empty result.  The vocabulary
    file must be on every machine.
    """
    spark, found = docs.sparkSession, cut(docs, vocabulary, size, end)
    parts = settle(found.groupBy("part", "length").agg(F.count("*").alias("n")))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    slots = plan(counts)
    shared = spark.sparkContext.broadcast(slots[np.lexsort((slots[:, 1], slots[:, 0]))])
    before = settle(parts.select(F.col("part").alias("of"), F.col("length").alias("long"),
                                 (F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")).alias("before")))
    place = F.pandas_udf(lambda length, number: _place(shared.value, length, number), "sequence_id long, offset long")
    numbered = join_small(found, before, (F.col("part") == F.col("of")) & (F.col("length") == F.col("long")))
    return numbered.withColumn("place", place("length", F.col("number") + F.col("before"))) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
