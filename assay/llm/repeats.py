"""Find passages that repeat across documents by the hashes of their words.

Of all suffixes only those at minimisers are kept: each run of ``least_words``
words belongs to the one suffix in its first half whose core, a hash of the
words that follow, is the lowest.  Runs with equal words belong to equal cores
wherever they stand.  Cores that only one document has are dropped first.  The
runs of the others are grouped by a hash of all their words, and a run that two
documents have is a repeat.  So neither the order of the suffixes nor the way
they are dealt to tasks decides what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assay.session import scratch_dir

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A number for each byte value.
_LETTERS = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case, from running sums over the letters."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", dtype=np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))  # where words begin and end in turn
    starts, ends = edges[::2], edges[1::2]
    size = 1 << len(raw).bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[raw] * _powers(_BASE, size)[:len(raw)], dtype=np.uint64)))
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def lowest_of(order: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbours the position of the lowest, the first one of equals."""
    at, reach = np.arange(len(order)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at, reach = np.where(order[left] <= order[right], left, right), reach + step
    return at


def suffixes(text: str | None, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The core of each kept suffix, where the first run that belongs to it begins, and a 32-bit hash of every run in order."""
    hashes = word_hashes(text)
    n, width = len(hashes), (least_words + 1) // 2
    if n < least_words:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    size = 1 << n.bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, size)[:n], dtype=np.uint64)))
    cores, runs = (_mixed((sums[k:] - sums[:-k]) * _powers(_INVERSE, size)[: n - k + 1]) for k in (least_words - width + 1, least_words))
    owner = lowest_of(cores, width)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return cores[owner[first]].view(np.int64), first.astype(np.int32), (runs >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _suffix_rows(docs: list[int], parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    cores, first, runs = (np.concatenate(part) for part in zip(*parts))
    counts = [len(part[0]) for part in parts]
    before = np.cumsum([0, *(len(part[2]) for part in parts)])
    ends = np.append(first + np.repeat(before[:-1], counts), before[-1]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(cores), pa.array(np.repeat(np.array(docs, np.int64), counts)), pa.array(first),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(runs))], ["core", "doc_id", "first", "runs"])


def _in_two_documents(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that rows of at least two documents have."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select(key)


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``(doc_id, start, end)``: word positions (from 0, ``end`` excluded) of passages that another document has too.

    Passages have at least ``least_words`` words; case (A-Z) and white space are
    ignored, and overlapping ones are joined.  Repeats inside one document don't
    count, nor do rows that repeat a ``doc_id``.  Null and shorter texts have no
    passages, and rows without a ``doc_id`` are left out.  ``doc_id`` must be a number.  An empty table gives an empty result.
    """
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield _suffix_rows(part["doc_id"].to_pylist(), [suffixes(text.as_py(), least_words) for text in part["text"]])

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (rows.select(["core", "doc_id"]) for rows in sampled(batches))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # Texts are read twice, as the suffixes of all of them take more room than the texts.
    shared = _in_two_documents(texts.mapInArrow(cores, "core long, doc_id long"), "core")
    folder = scratch_dir(docs.sparkSession, "suffixes")
    texts.mapInArrow(sampled, "core long, doc_id long, first int, runs array<int>").join(shared, "core", "left_semi").write.parquet(folder)
    runs = docs.sparkSession.read.parquet(folder).select("core", "doc_id", "first", F.posexplode("runs").alias("after", "hash")) \
        .select(F.xxhash64("core", "hash").alias("run"), "doc_id", (F.col("first") + F.col("after")).alias("start"))
    repeats = runs.join(_in_two_documents(runs, "run"), "run", "left_semi")
    by_start = W.partitionBy("doc_id").orderBy("start")
    islands = repeats.withColumn("new", F.coalesce(F.col("start") > F.lag("start").over(by_start) + least_words, F.lit(True)).cast("int")) \
        .withColumn("island", F.sum("new").over(by_start.rowsBetween(W.unboundedPreceding, W.currentRow)))
    return islands.groupBy("doc_id", "island").agg(F.min("start").cast("long").alias("start"), (F.max("start") + least_words).cast("long").alias("end")) \
        .drop("island")
