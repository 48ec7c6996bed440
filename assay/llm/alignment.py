"""Align the tokens of two tokenizers over the same texts by merging them in lockstep.

Every document of a chunk has a pointer into its tokens of A and one into those
of B, and all pointers form one state vector.  A step compares where the two
current tokens end, moves the pointer of the one that ends first, and cuts a
document where both end at once.  Documents that are through leave the vector.
Between two cuts lies a group, and all its A tokens are linked to all its B
tokens.

How many documents hold a pair of ids linked is a count over the whole corpus.
It is looked up for a chunk's distinct pairs at a time, so it needs no table
that fits a single machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.vocabulary import byte_bpe, pieces
from assay.session import scratch_dir

#: Characters of the texts that are merged in one state vector, and whose pairs are looked up together.
CHUNK = 1 << 21
#: A pair of ids is one number: the A id, then the B id in this many bits.
PAIR_BITS = 20
PAIR_BASE = 1 << PAIR_BITS


class Groups(NamedTuple):
    """Groups in order of text: the document, the first A and B token, and how many of each; tokens are numbered through."""
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


def merge(ends_a: np.ndarray, counts_a: np.ndarray, ends_b: np.ndarray, counts_b: np.ndarray) -> Groups:
    """The groups of documents given by where their tokens end (in bytes) and how many tokens they have.

    Both sides of a document end at the same byte.  Documents without tokens have no group.
    """
    after_a, after_b = np.cumsum(counts_a), np.cumsum(counts_b)
    has = counts_a > 0
    a, b, last = (after_a - counts_a)[has], (after_b - counts_b)[has], after_a[has]
    start_a, start_b, cuts = a, b, []
    while len(a):
        left, right = ends_a[a], ends_b[b]
        a, b, cut = a + (left <= right), b + (right <= left), left == right
        cuts.append((a[cut], b[cut]))
        going = a < last  # a document's last step is a cut
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    to_a, to_b = (np.sort(np.concatenate([np.zeros(0, np.int64), *side])) for side in zip(*cuts or [((), ())]))
    doc = np.searchsorted(after_a, to_a)
    first = np.diff(doc, prepend=-1) > 0
    from_a, from_b = np.roll(to_a, 1), np.roll(to_b, 1)
    from_a[first], from_b[first] = start_a, start_b
    return Groups(doc, from_a, from_b, to_a - from_a, to_b - from_b)


def group_links(groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, A token and B token of every link, in order of documents."""
    n = groups.n_a * groups.n_b
    of = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    return groups.doc[of], groups.a[of] + k // groups.n_b[of], groups.b[of] + k % groups.n_b[of]


def _written(ids_a: np.ndarray, ids_b: np.ndarray, groups: Groups, letters: list[bytes], documents: int) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2``."""
    seps_a, seps_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)  # 0: a comma follows
    seps_a[groups.a + groups.n_a - 1], seps_b[groups.b + groups.n_b - 1] = 1, 2
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.repeat(groups.b, groups.n_a)] = ids_a * 3 + seps_a
    codes[np.arange(len(ids_b)) + np.repeat(groups.a + groups.n_a, groups.n_b)] = ids_b * 3 + seps_b
    ends = np.cumsum(np.bincount(groups.doc, groups.n_a + groups.n_b, documents)).astype(np.int64)
    return [b"".join(map(letters.__getitem__, codes[start:end].tolist()))[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def tokenize(texts: Iterable[str | None], path_a: str, path_b: str) -> tuple[np.ndarray, ...]:
    """``ids, ends, counts`` of A, then of B; a text that either can't give back with a space before it has no tokens."""
    (model_a, bytes_a), (model_b, bytes_b) = byte_bpe(path_a), pieces(path_b)
    sizes_a, sizes_b = (np.array([len(t) for t in content]) for content in (bytes_a, bytes_b))
    parts, counts = [], []
    for text in texts:
        a = model_a.encode_ordinary(" " + text) if text else []
        b = model_b.encode(text, num_threads=1) if text else []
        raw = (" " + text).encode() if text else b""
        if b"".join(map(bytes_a.__getitem__, a)) != raw or b"".join(map(bytes_b.__getitem__, b)) != raw:
            a = b = []
        own_a, own_b = np.array(a, np.int64), np.array(b, np.int64)
        parts.append((own_a, np.cumsum(sizes_a[own_a]), own_b, np.cumsum(sizes_b[own_b])))
        counts.append((len(a), len(b)))
    ids_a, ends_a, ids_b, ends_b = (np.concatenate(part) for part in zip(*parts))
    n_a, n_b = np.array(counts, np.int64).T
    return ids_a, ends_a, n_a, ids_b, ends_b, n_b


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts of neighbouring rows, about ``CHUNK`` characters at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        start = 0
        for at, text in enumerate(batch["text"], 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 1
            if size >= CHUNK or at == len(batch):
                keys.append(batch["doc_id"][start:at])
                start = at
            if size >= CHUNK:
                yield pa.concat_arrays(keys), texts
                keys, texts, size = [], [], 0
    if texts:
        yield pa.concat_arrays(keys), texts


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per document with its links between the tokens of a byte-level BPE (A) and a SentencePiece model (B).

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links.
    - ``n_best``: links whose pair of ids stands in more documents than any
      other pair of that A id, ties included.
    - ``count_sum``: over the links, how many documents hold the pair linked.
    - ``groups_sha256``: a digest of the groups, empty without tokens.

    Texts that are null or empty, or that a tokenizer changes, have no tokens.
    Repeated rows count as documents of their own.  An empty table gives an
    empty result.  The files must be on every machine.
    """
    spark, kind, folder = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString(), scratch_dir(docs.sparkSession, "alignment")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (keys, texts) in enumerate(_chunks(batches)):
            yield from _chunk_rows(number, keys, texts, path_a, path_b)

    docs.select("doc_id", "text").mapInArrow(aligned, f"chunk long, summary boolean, doc_id {kind}, {' long, '.join(numbers)} long, groups_sha256 string, "
                                                      "pairs array<long>, times array<int>") \
        .withColumn("chunk", F.spark_partition_id().cast("long") * (1 << 32) + F.col("chunk")).write.parquet(folder)
    held = spark.read.parquet(folder).where("summary").select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("held")) \
        .select("chunk", F.col("held.pairs").alias("pair"), F.col("held.times").alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", PAIR_BITS))
    highest = totals.groupBy("a").agg(F.max("count").alias("highest"))  # at most one row per id of A
    worth = held.select("chunk", "pair").join(totals.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair")

    def counted(rows: pd.DataFrame, worth: pd.DataFrame) -> pd.DataFrame:
        worth = worth.sort_values("pair")
        at = np.searchsorted(worth["pair"].to_numpy(), np.concatenate([np.zeros(0, np.int64), *rows["pairs"]]))
        times, ends = np.concatenate([np.zeros(0, np.int64), *rows["times"]]).astype(np.int64), np.cumsum(rows["pairs"].map(len).to_numpy())
        found = rows.drop(columns=["chunk", "pairs", "times"])
        for name, value in (("n_best", worth["best"].to_numpy()), ("count_sum", worth["count"].to_numpy())):
            sums = np.concatenate(([0], np.cumsum(times * value[at])))
            found[name] = np.diff(sums[np.concatenate(([0], ends))])
        return found

    return spark.read.parquet(folder).where("not summary").drop("summary").groupBy("chunk").cogroup(worth.groupBy("chunk")) \
        .applyInPandas(counted, f"doc_id {kind}, {' long, '.join(numbers)} long, groups_sha256 string, n_best long, count_sum long")


def _chunk_rows(number: int, keys: pa.Array, texts: list[str | None], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """A row for each text with its distinct pairs, then one that says how many texts hold each pair."""
    ids_a, ends_a, n_a, ids_b, ends_b, n_b = tokenize(texts, path_a, path_b)
    groups, size = merge(ends_a, n_a, ends_b, n_b), len(texts)
    digests = [hashlib.sha256(t).hexdigest() if t else "" for t in _written(ids_a, ids_b, groups, _letters(path_a, path_b), size)]
    per_text = lambda values: np.bincount(groups.doc, values, size).astype(np.int64)
    doc, a, b = group_links(groups)
    keyed = doc * PAIR_BASE ** 2 + ids_a[a] * PAIR_BASE + ids_b[b]
    own, times = np.unique(keyed, return_counts=True)
    doc, pairs = own // PAIR_BASE ** 2, own % PAIR_BASE ** 2
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=size)))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(v)) for v in (pairs, times.astype(np.int32))]
    columns = [pa.array(np.full(size, number)), pa.array(np.zeros(size, bool)), keys, pa.array(n_a), pa.array(n_b), pa.array(per_text(np.ones(len(groups.doc)))),
               pa.array(per_text(groups.n_a * groups.n_b)), pa.array(digests), *lists]
    names = ["chunk", "summary", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    whole = pa.RecordBatch.from_arrays(columns, names)
    for start in range(0, size, 1000):
        yield whole.slice(start, 1000)
    met, held = np.unique(pairs, return_counts=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(met)], pa.int32()), pa.array(v)) for v in (met, held.astype(np.int32))]
    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([True]), *[pa.nulls(1, c.type) for c in columns[2:8]], *lists], names)


@lru_cache(maxsize=4)
def _letters(path_a: str, path_b: str) -> list[bytes]:
    """Every id in digits, with a comma, a bar and a semicolon after it in turn."""
    return [b"%d%s" % (i, end) for i in range(max(len(byte_bpe(path_a)[1]), len(pieces(path_b)[1]))) for end in (b",", b"|", b";")]
