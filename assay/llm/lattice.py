"""Near-duplicate embeddings by lattice hashing.

Each table projects a vector to eight random directions and decodes the result
to the nearest point of the E8 lattice, the densest packing in eight
dimensions.  A vector is entered under that point and under the next nearest
ones, so that two close vectors on either side of a cell border still meet.
Whoever meets is compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.buckets import meet
from assay.llm.components import connected_components
from assay.llm.words import settle

#: Vectors of one cell, or of one linked group, that meet in a task at a time.
BLOCK = 1024
#: E8 is the points with whole coordinates, or whole coordinates plus a half, whose sum is even.  Starting from each
#: coordinate rounded, these are the coordinates to round the other way (0: the one nearest to a tie), first for
#: an even sum, then for an odd one.
ROUNDED_AWAY = (((), (0, 1), (0, 2), (1, 2), (0, 3), (0, 1, 2, 3)), ((0,), (1,), (2,), (3,), (0, 1, 2)))


def nearest_points(at: np.ndarray, probes: int) -> np.ndarray:
    """Twice the coordinates of the nearest E8 points, nearest first: ``(n, 8)`` to ``(n, probes, 8)``."""
    points, distances = [], []
    for shift in (0.0, 0.5):
        rounded = np.rint(at - shift)
        rest = at - shift - rounded
        step, extra = np.where(rest >= 0, 1.0, -1.0), 1 - 2 * np.abs(rest)
        order, odd = np.argsort(extra, axis=1), rounded.sum(axis=1) % 2 != 0
        for parity, choices in enumerate(ROUNDED_AWAY):
            for away in choices:
                point, distance = rounded.copy(), np.where(odd == parity, (rest ** 2).sum(axis=1), np.inf)
                for rank in away:
                    chosen = order[:, rank: rank + 1]
                    np.put_along_axis(point, chosen, np.take_along_axis(point + step, chosen, 1), 1)
                    distance += np.take_along_axis(extra, chosen, 1)[:, 0]
                points.append(2 * (point + shift))
                distances.append(distance)
    best = np.argsort(np.stack(distances, 1), axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(np.stack(points, 1), best[:, :, None], 1).astype(np.int64)


def cell_keys(vectors: np.ndarray, tables: int, probes: int, width: float, seed: int) -> np.ndarray:
    """``(n, tables * probes)`` keys of the cells that unit vectors are entered under."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    keys = []
    for _ in range(tables):
        points = nearest_points(vectors @ draw.standard_normal((vectors.shape[1], 8)) / width, probes)
        keys.append((points * draw.integers(1, 1 << 62, 8)).sum(axis=2) + draw.integers(1 << 62))
    return np.concatenate(keys, axis=1)


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of very large and very small numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_to(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector the position of the first member of its linked group; members leave the search once reached."""
    first, left = np.arange(len(vectors)), np.arange(len(vectors))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = vectors[left] @ vectors[reached.pop()] >= cosine
            found, left = left[near], left[~near]
            first[found] = root
            reached.extend(found)
    return first


def _edges(cells: DataFrame, cosine: float) -> DataFrame:
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def edges(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ids, vectors in parts:
            out = []
            for own, rows in zip(ids, vectors):
                first = linked_to(_unit(rows), cosine)
                out.append([(int(own[i]), int(own[r])) for i, r in enumerate(first) if i != r])
            yield pd.Series(out)

    return cells.select(F.explode(edges("members.id", "members.vector")).alias("edge")).select("edge.a", "edge.b").distinct()


def _link_counts(groups: DataFrame, cosine: float) -> DataFrame:
    """``(id, links)`` from groups of one component's vectors: how many vectors, copies included, each is linked to."""
    @F.pandas_udf("array<struct<id:long,links:long>>")
    def count(blocks: pd.Series, i: pd.Series, j: pd.Series) -> pd.Series:
        out = []
        for members, left, right in zip(blocks, i, j):
            ids, copies, at = (np.array([m[k] for m in members]) for k in ("id", "copies", "block"))
            unit = _unit([m["vector"] for m in members])
            links = np.zeros(len(ids), dtype=np.int64)
            a, b = at == left, at == right
            near = unit[a] @ unit[b].T >= cosine
            links[a] = near @ copies[b]
            if left != right:
                links[b] = near.T @ copies[a]
            else:
                links -= np.where(near.diagonal(), copies, 0)  # a vector isn't linked to itself
            out.append([{"id": int(x), "links": int(n)} for x, n in zip(ids, links)])
        return pd.Series(out)

    return groups.select(F.explode(count("members", "i", "j")).alias("found")).groupBy("found.id").agg(F.sum("found.links").alias("links"))


def near_duplicates(rows: DataFrame, cosine: float = 0.93, tables: int = 8, probes: int = 4, width: float = 1.0,
                    seed: int = 11) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and their cosine is at least
    ``cosine``.  The lattice finds the groups; links are then counted among all
    members of a group, so ``n_links`` is exact for the group found.  Equal
    vectors are compared once and counted as often as they occur.  A vector
    with a null label, or that is null, empty, zero or holds null or non-finite
    components, is linked with nothing; nor are vectors of different lengths.
    """
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.struct("label", "embedding")).alias("place"))
    distinct = settle(given.where("place is not null").groupBy("place").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "copies", "place", F.col("place.label").alias("label"), F.col("place.embedding").alias("vector"),
                              F.size("place.embedding").alias("length")))

    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series) -> pd.Series:
        lengths, keys = vectors.map(len), pd.Series([None] * len(vectors), dtype=object)
        for length in lengths.unique():
            same = np.nonzero(lengths == length)[0]
            for row, key in zip(same, cell_keys(_unit(vectors.iloc[same]), tables, probes, width, seed)):
                keys.iat[row] = key
        return keys

    entries = distinct.select("id", "label", "length", F.explode(F.array_distinct(cells("vector"))).alias("cell"))
    crowded = entries.groupBy("label", "length", "cell").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = entries.join(crowded, ["label", "length", "cell"]).join(distinct.select("id", "vector"), "id") \
        .select("label", "length", "cell", F.struct("id", "vector").alias("member"))
    found = settle(connected_components(_edges(meet(met, ["label", "length", "cell"], "member", BLOCK), cosine)))

    grouped = distinct.join(found, F.col("id") == F.col("node")).groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = distinct.join(found, F.col("id") == F.col("node")).join(grouped, "component") \
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")) \
        .agg(F.collect_list(F.struct("id", "copies", "block", "vector")).alias("members"))
    links = _link_counts(dealt, cosine)
    classes = distinct.join(found, F.col("id") == F.col("node"), "left").join(links, "id", "left") \
        .select("place", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return given.join(classes, "place", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").cast("long").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
