"""Mine hard negatives with an inverted multi-index.

The two halves of every vector are each assigned to the nearest entry of a
codebook, and the pair of entries is the vector's cell.  No vector of a cell can
score higher against an anchor than the two entries' own scores, each raised by
the entry's radius.  So an anchor visits cells in order of that bound, taking
the next pair of entries from a heap, and stops as soon as no cell left can
change what it has found.

Rows and anchors are dealt to blocks of bounded size, and every block of anchors
meets every block of rows in a task of its own.  What the tasks find is merged
by anchor.  A first pass finds the positives, a second one the negatives within
each positive's window of scores.  Codebooks only decide the order of visits:
results are exact whatever they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.llm.words import draw, settle

#: Rows and anchors that meet in a task.
ROWS, ANCHORS = 1 << 15, 1 << 11
#: Entries of each codebook, and about how many vectors they are fitted to.
ENTRIES, SAMPLE = 16, 8192


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down; null if any is null, infinite or not a number."""
    x = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(x, lambda x: F.floor(x)))


def codebook(vectors: np.ndarray, entries: int = ENTRIES, rounds: int = 8) -> np.ndarray:
    """Centres of the vectors by k-means; fewer than ``entries`` if there are fewer vectors."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:entries]].astype(float)
    for _ in range(rounds):
        own = nearest(vectors, centres)
        for i in np.unique(own):
            centres[i] = vectors[own == i].mean(axis=0)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class Index:
    """The vectors of one block by cell, with the radii of the codebook entries there."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.half, self.books = vectors.shape[1] // 2, books
        halves = vectors[:, : self.half], vectors[:, self.half:]
        own = [nearest(part, book) for part, book in zip(halves, books)]
        self.radii = [np.zeros(len(book)) for book in books]
        for part, book, entry, radius in zip(halves, books, own, self.radii):
            np.maximum.at(radius, entry, np.linalg.norm(part - book[entry], axis=1))
        cell = own[0] * len(books[1]) + own[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """The cells with rows as ``(bound, rows)``, those that may score highest first."""
        bounds = [book @ part + radius * np.linalg.norm(part) for part, book, radius
                  in zip((anchor[: self.half], anchor[self.half:]), self.books, self.radii)]
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        left, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-(left[0] + right[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-(left[i] + right[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(left):  # each pair is pushed once
                heapq.heappush(heap, (-(left[i + 1] + right[0]), i + 1, 0))
            cell = first[i] * len(right) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # Scores are whole numbers; the margin is above any rounding of the bound.
                yield -bound + 0.5 + abs(bound) * 1e-9, slice(self.starts[cell], self.starts[cell + 1])


class Window(NamedTuple):
    """Scores that count, both ends included, as hundredths; and the best found so far."""
    low: float
    high: float
    best: list[tuple[int, int]]


def search(index: Index, anchor: np.ndarray, wanted: np.ndarray, windows: list[Window], most: int) -> None:
    """Fill each window with its ``most`` best ``(-score, id)`` among the ``wanted`` rows of the index."""
    open_windows = windows
    for bound, rows in index.visit(anchor):
        # Closed: nothing left reaches the window, or beats the last one in it.
        open_windows = [w for w in open_windows if 100 * bound >= w.low and (len(w.best) < most or bound >= -w.best[-1][0])]
        if not open_windows:
            return
        chosen = wanted[rows]
        if not chosen.any():
            continue
        scores, ids = np.rint(index.vectors[rows][chosen] @ anchor).astype(np.int64), index.ids[rows][chosen]
        for w in open_windows:
            inside = np.flatnonzero((100 * scores >= w.low) & (100 * scores <= w.high))
            if len(inside) > most:  # ids are in order, so the first of equals are the smallest
                inside = inside[np.argsort(-scores[inside], kind="stable")[:most]]
            w.best[:] = sorted([*w.best, *zip((-scores[inside]).tolist(), ids[inside].tolist())])[:most]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _blocks(key: str, n: int, size: int) -> tuple[Column, int]:
    blocks = max(1, -(-n // size))
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), blocks


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows with ``is_anchor``.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers of at most
    20 bits, all of one length).  A score is the inner product with the anchor.
    An anchor's positives are the ``positives`` other rows of its label that
    score highest, and the negatives of each the ``negatives`` rows of other
    labels that score highest from ``least_share`` percent of the positive's
    score up to all of it; smaller ids come first among equals.  Rows in which
    anything is null take no part.  ``vec_id`` is unique.  An empty table gives an
    empty result, and so does a positive without a negative in its window.
    """
    spark = rows.sparkSession
    used = settle(rows.where("vec_id is not null and label is not null and vector is not null").select("vec_id", "label", "vector", is_anchor.alias("is_anchor")))
    anchors = used.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("label"), F.col("vector").alias("vector"))
    row_block, row_blocks = _blocks("vec_id", used.count(), ROWS)
    anchor_block, anchor_blocks = _blocks("anchor_id", anchors.count(), ANCHORS)
    sample = draw(used.select("vector"), SAMPLE).toPandas()["vector"]
    fitted = _matrix(sample) if len(sample) else np.zeros((1, 2))
    half = fitted.shape[1] // 2
    books = spark.sparkContext.broadcast((codebook(fitted[:, :half]), codebook(fitted[:, half:])))
    dealt = used.select("vec_id", "label", "vector", row_block.alias("i"), F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("j")).groupBy("i", "j")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("i")

    def best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        """The best finds of all blocks, ``rank`` from 1."""
        kept = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most)
        return found.groupBy(*keys).agg(kept.alias("found")).select(*keys, F.posexplode("found").alias("rank", "one")) \
            .select(*keys, (F.col("rank") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.score")).alias("score"))

    def indexed(held: pd.DataFrame) -> Index:
        return Index(held["vec_id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"]), books.value)

    def as_found(lists: list[list[tuple[int, int]]]) -> list[list[dict[str, int]]]:
        return [[{"score": s, "id": i} for s, i in one] for one in lists]

    def same_label(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame(columns=["anchor_id", "found"], dtype=object)
        index, out = indexed(held), []
        for anchor_id, label, vector in zip(asked["anchor_id"], asked["label"], _matrix(asked["vector"])):
            window = Window(-np.inf, np.inf, [])
            search(index, vector, (index.labels == label) & (index.ids != anchor_id), [window], positives)
            out.append(window.best)
        return pd.DataFrame({"anchor_id": asked["anchor_id"], "found": as_found(out)})

    def other_label(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "found"], dtype=object)
        index, out = indexed(held), []
        for anchor_id, label, vector, given in zip(asked["anchor_id"], asked["label"], _matrix(asked["vector"]), asked["positives"]):
            windows = [Window(least_share * p["score"], 100 * p["score"], []) for p in given]
            search(index, vector, index.labels != label, [w for w in windows if w.low <= w.high], negatives)
            out += [(anchor_id, p["id"], p["score"], one) for p, one in zip(given, as_found([w.best for w in windows]))]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "found"])

    finds = "found array<struct<score:long,id:long>>"
    asked = anchors.select("*", anchor_block.alias("j"), every_block).groupBy("i", "j")
    near = best(dealt.cogroup(asked).applyInPandas(same_label, f"anchor_id long, {finds}"), ["anchor_id"], positives)
    given = settle(near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asked = anchors.join(given, "anchor_id").select("*", anchor_block.alias("j"), every_block).groupBy("i", "j")
    found = dealt.cogroup(asked).applyInPandas(other_label, f"anchor_id long, positive_id long, positive_score long, {finds}")
    return best(found, ["anchor_id", "positive_id", "positive_score"], negatives) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
