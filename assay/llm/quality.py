"""Classify document quality from random-indexing word vectors.

Every word has a fixed random index vector.  A word's own vector is the sum of
the index vectors of the words around it, over the labelled texts, so words
used alike are alike.  The same is done for word shapes (case, digits,
punctuation), which speak for words that no labelled text has.  A document is
pooled into the mean of its word vectors, their spread, and how much they
change from word to word; the last two fall when a text repeats itself.  A
two-layer network in numpy turns that into a probability, calibrated by a
temperature on labelled documents that it wasn't fitted to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.calibration import Adam, fit_temperature
from assay.llm.words import draw, join_small, settle, word_list
from assay.session import limit_batches

#: Rows of the word-vector table, which words and shapes are hashed to, and length of a vector.
ROWS, LENGTH = 1 << 15, 32
#: Words whose rows a task keeps before it starts anew.
KEPT = 1 << 16
#: Words on either side that count as a word's context.
AROUND = 2
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 else 48 if 48 <= b <= 57 else 128 if b >= 128 else b for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def _index_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each row of the table."""
    return np.random.default_rng(17).choice(np.array([-1, 0, 1], dtype=np.float32), (ROWS, LENGTH), p=[0.1, 0.8, 0.1])


def table_rows(words: list[bytes], seen: dict[bytes, int]) -> np.ndarray:
    """``(n, 2)``: the table rows of each word and of its shape; ``seen`` keeps them, as one number, for the next text."""
    for word in set(words).difference(seen):
        shape = _RUN.sub(rb"\1", word.translate(_SHAPE))
        seen[word] = xxhash.xxh32_intdigest(word, 1) % ROWS * ROWS + xxhash.xxh32_intdigest(shape, 2) % ROWS
    return np.stack(np.divmod(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)), ROWS), axis=1)


def _rows_of(texts: pd.Series) -> Iterator[np.ndarray]:
    seen: dict[bytes, int] = {}
    for text in texts:
        yield table_rows(word_list(text, lower=False), seen)
        if len(seen) > KEPT:
            seen.clear()


def learn_vectors(texts: DataFrame) -> np.ndarray:
    """The word-vector table from the ``text`` column.  Tasks send one summed row for each table row that they met."""
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, total = _index_vectors(), np.zeros((ROWS, LENGTH), dtype=np.float64)
        for batch in batches:
            for rows in _rows_of(batch["text"]):
                own = index[rows[:, 0]] + index[rows[:, 1]]
                near = np.zeros_like(own)
                for k in range(1, min(AROUND, len(own) - 1) + 1):
                    near[k:] += own[:-k]
                    near[:-k] += own[k:]
                for side in (0, 1):
                    order = np.argsort(rows[:, side], kind="stable")
                    met, first = np.unique(rows[order, side], return_index=True)
                    if len(met):
                        total[met] += np.add.reduceat(near[order], first)
        met = np.nonzero(total.any(axis=1))[0]
        if len(met):  # an empty frame has no array columns
            yield pd.DataFrame({"row": met, "at": [list(range(LENGTH))] * len(met), "part": list(total[met])})

    sums = texts.select("text").mapInPandas(contexts, "row long, at array<int>, part array<double>") \
        .groupBy("row").agg(*[F.sum(F.col("part")[i]).alias(f"v{i}") for i in range(LENGTH)]).toPandas()
    table = np.zeros((ROWS, LENGTH), dtype=np.float32)
    if len(sums):
        vectors = sums[[f"v{i}" for i in range(LENGTH)]].to_numpy()
        table[sums["row"].to_numpy()] = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return table


def pool(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean, spread and change from word to word of a text's word vectors; zeros for a text without words."""
    sums, squares, change = (np.zeros(LENGTH) for _ in range(3))
    for at in range(0, len(rows), 65536):  # a piece and the first word of the next
        vectors = table[rows[at: at + 65537, 0]] + table[rows[at: at + 65537, 1]]
        change += np.abs(np.diff(vectors, axis=0)).sum(axis=0)
        own = vectors[:65536]
        sums += own.sum(axis=0)
        squares += (own * own).sum(axis=0)
    n = max(len(rows), 1)
    mean = sums / n
    return np.concatenate([mean, np.sqrt(np.maximum(squares / n - mean ** 2, 0)), change / n])


class Network:
    """Two layers from pooled features to the probability of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.mean = features.mean(axis=0) if len(features) else np.zeros(3 * LENGTH)
        self.scale = features.std(axis=0) + 1e-6 if len(features) else np.ones(3 * LENGTH)
        self.first, self.bias = draw.standard_normal((len(self.mean), hidden)) / np.sqrt(len(self.mean)), np.zeros(hidden)
        self.second, self.level = draw.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)
        self.temperature = 1.0
        order = draw.permutation(len(labels))
        held, fitted = order[: len(order) // 5], order[len(order) // 5:]
        adam = Adam([self.first, self.bias, self.second, self.level], 0.003)
        for _ in range(epochs if len(set(labels)) > 1 else 0):
            for batch in np.array_split(draw.permutation(fitted), max(1, len(fitted) // 128)):
                x = (features[batch] - self.mean) / self.scale
                inner = np.maximum(x @ self.first + self.bias, 0)
                error = (1 / (1 + np.exp(-np.clip(inner @ self.second + self.level, -40, 40))) - labels[batch]) / len(batch)
                back = np.outer(error, self.second) * (inner > 0)
                adam.step([x.T @ back + 1e-4 * self.first, back.sum(axis=0), inner.T @ error + 1e-4 * self.second, error.sum(keepdims=True)])
        if len(set(labels)) > 1:
            logits = self.logits(features[held])
            self.temperature = fit_temperature(np.column_stack([np.zeros(len(held)), logits]), labels[held].astype(int))
        elif len(labels):
            self.level[:] = 4.0 if labels[0] else -4.0
            self.second[:] = 0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.maximum((features - self.mean) / self.scale @ self.first + self.bias, 0) @ self.second + self.level

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def score(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``score``: the probability, from its whole text alone, that its label is 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null is ignored).  Word
    vectors and network are fitted to the texts of about ``most_labelled`` of
    its rows at most, drawn at random.  Null and empty texts pool to zeros and
    are scored like any other.  Without labels every score is near a half; with
    one kind of label it is near that one.  Repeated rows are scored each, and
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    drawn = settle(draw(labels.where("label is not null").select(F.col("doc_id").alias("labelled"), F.col("label").cast("int")), most_labelled))
    sample = settle(join_small(docs.select("doc_id", "text"), drawn, F.col("doc_id") == F.col("labelled")).select("text", "label"))
    table = spark.sparkContext.broadcast(learn_vectors(sample))

    def pooled(texts: pd.Series) -> np.ndarray:
        return np.stack([pool(rows, table.value) for rows in _rows_of(texts)])

    features = F.pandas_udf(lambda texts: pd.Series(list(pooled(texts))), "array<double>")
    fitted = sample.select(features("text").alias("features"), "label").toPandas()
    given = np.stack(fitted["features"]) if len(fitted) else np.zeros((0, 3 * LENGTH))
    network = spark.sparkContext.broadcast(Network(given, fitted["label"].to_numpy(float)))
    probability = F.pandas_udf(lambda texts: pd.Series(network.value.probabilities(pooled(texts))), "double")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text").select("doc", probability("text").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` scored at ``least`` or more, with their columns."""
    return score(docs, labels).where(F.col("score") >= least).select("doc.*")
