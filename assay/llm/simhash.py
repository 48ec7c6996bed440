"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Two fingerprints that differ in at most ``distance`` of 64 bits
differ in at most ``distance`` of 8 bytes, so they agree on at least
``8 - distance`` bytes in place.  An inverted index over every choice of that
many byte positions therefore meets each such pair at least once.  Inside an
index entry the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.buckets import meet
from assay.llm.components import connected_components
from assay.llm.words import join_small, settle, word_list
from assay.session import limit_batches

#: Fingerprints of one index entry that a task compares with each other at once.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are lower-cased (A-Z); shingles are joined by single spaces, repeats
    count, and each is hashed with XXH64 (seed 42).  A shorter text is one
    shingle.  A bit is set if it is set in over half the hashes.  Null and
    blank texts give 0.
    """
    words = word_list(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
                         dtype="<u8", count=len(words) - size + 1)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at: at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def groups_within(marks: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of its group's first member, groups being linked by ``distance`` bits.

    Members leave the search once they are reached, so a dense group costs one
    pass and no list of its pairs is ever made.
    """
    first, left = np.arange(len(marks)), np.arange(len(marks))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(marks[left] ^ marks[one]) <= distance
            found, left = left[near], left[~near]
            first[found] = root
            reached.extend(found)
    return first


def link_fingerprints(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    ``marks`` has distinct ``fingerprint`` values, each with an ``id``.  Index
    entries with one fingerprint are left out; larger ones are cut into blocks
    and every two blocks meet in a group of their own, so no task holds more
    than two blocks.
    """
    if not 0 <= distance < 8:
        raise ValueError("the byte index needs a distance from 0 to 7")
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = marks.select("id", "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
                         .alias("bytes", "entry"))
    groups = meet(index.withColumn("mark", F.struct("fingerprint", "id")), ["bytes", "entry"], "mark", BLOCK)
    met = groups.select(F.col("members.fingerprint").alias("marks"), F.col("members.id").alias("ids"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def edges(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for values, ids in parts:
            out = []
            for mark, own in zip(values, ids):
                first = groups_within(np.ascontiguousarray(mark, dtype=np.int64).view(np.uint64), distance)
                out.append([(int(own[i]), int(own[r])) for i, r in enumerate(first) if i != r])
            yield pd.Series(out)

    return met.select(F.explode(edges("marks", "ids")).alias("edge")).select("edge.a", "edge.b").distinct()


def _mark(shingle_words: int):
    return F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``group``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``distance`` bits, null if none of them has one; ``group`` is the smallest
    fingerprint reachable.  Only ``doc_id`` and ``text`` are read.  Null and blank
    texts share the fingerprint 0 and are linked like any other; repeated rows
    stay; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    marked = settle(docs.select("doc_id", _mark(shingle_words)("text").alias("fingerprint")))
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    found = connected_components(link_fingerprints(distinct.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    grouped = settle(distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    # Most groups are one fingerprint, whose first document is known already.
    joined = grouped.join(found.select(F.col("component").alias("group")).distinct(), "group", "left_semi") \
        .groupBy("group").agg(F.min("first").alias("least"))
    classes = grouped.join(joined, "group", "left").select("fingerprint", "group", F.coalesce("least", "first").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "group")


def one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate group, with all their columns.

    A group in which no row has a ``doc_id`` keeps one row.
    """
    found = settle(near_duplicates(docs, shingle_words, distance))
    # Few documents go, so the texts of the others needn't be shuffled to find them.
    dropped = settle(found.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
                     .where("not kept").select(F.col("doc_id").alias("_dropped")))
    kept = join_small(docs.where("doc_id is not null"), dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    unnamed = found.where("component_id is null").select("fingerprint", "group").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    one_each = docs.where("doc_id is null").select(row.alias("row"), _mark(shingle_words)("text").alias("fingerprint")) \
        .join(unnamed, "fingerprint").groupBy("group").agg(F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")).select("row.*")
    return kept.unionByName(one_each)
