"""Identify the language of a text from hashed subword embeddings.

A text is the average of the embeddings of its subwords: runs of two to four
bytes, word borders included, hashed to a table.  A linear softmax reads the
language from that average.  Embeddings and softmax are trained together by
stochastic gradient descent in numpy.  Probabilities are calibrated on texts
held back from training, which also give the confidence below which a
prediction is better rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.calibration import fit_temperature, softmax
from assay.llm.words import draw, settle, word_list

#: Rows of the subword table, and length of an embedding.
ROWS, LENGTH = 2048, 16
UNDETERMINED = "und"


def subwords(text: str | None) -> np.ndarray:
    """The share of each table row among a text's subwords; zeros if it has none."""
    codes = np.frombuffer(b" " + b" ".join(word_list(text)) + b" ", dtype=np.uint8)
    counts = np.zeros(ROWS)
    for at in range(0, len(codes), 1 << 20):  # a piece and the three bytes after it
        piece = codes[at: at + (1 << 20) + 3].astype(np.uint32)
        run = piece
        for size in (2, 3, 4):
            run = (run[:-1] << np.uint32(8)) | piece[size - 1:]
            mixed = (run + np.uint32(size)) * np.uint32(2654435761)
            counts += np.bincount((mixed >> np.uint32(21))[: 1 << 20], minlength=ROWS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


class Classifier:
    """Averaged subword embeddings and a linear softmax over ``languages``."""

    def __init__(self, texts: np.ndarray, languages: list[str], precision: float = 0.99, epochs: int = 30, rate: float = 40.0, seed: int = 5):
        self.languages = sorted(set(languages))
        classes = np.array([self.languages.index(x) for x in languages], dtype=int)
        draw = np.random.default_rng(seed)
        embeddings = draw.standard_normal((ROWS, LENGTH)).astype(np.float32) * 0.1
        weights = draw.standard_normal((LENGTH, len(self.languages))).astype(np.float32) * 0.1
        order = draw.permutation(len(classes))
        held, fitted = order[: len(order) // 5], order[len(order) // 5:]
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for batch in np.array_split(draw.permutation(fitted), max(1, len(fitted) // 32)):
                if not len(batch):
                    continue
                average = texts[batch] @ embeddings
                error = softmax(average @ weights)
                error[np.arange(len(batch)), classes[batch]] -= 1
                error /= len(batch)
                slope = texts[batch].T @ (error @ weights.T)
                weights -= 0.02 * step * (average.T @ error)
                embeddings -= step * slope
        # The average of embeddings times the weights is the average of both multiplied.
        self.reading = embeddings @ weights
        self.temperature = fit_temperature(texts[held] @ self.reading, classes[held])
        chance = softmax(texts[held] @ self.reading / self.temperature) if len(held) else np.zeros((0, 1))
        sure, right = chance.max(axis=1), chance.argmax(axis=1) == classes[held]
        down = np.argsort(-sure, kind="stable")
        good = np.nonzero(np.cumsum(right[down]) >= precision * np.arange(1, len(down) + 1))[0]
        #: Predictions at least this sure were right in ``precision`` of the texts held back.
        self.least_sure = float(sure[down[good[-1]]]) if len(good) else 1.0

    def predict(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = softmax(texts @ self.reading / self.temperature)
        return np.array(self.languages, dtype=object)[chance.argmax(axis=1)], chance.max(axis=1)


def identify(docs: DataFrame, known: DataFrame, most_known: int = 5_000, precision: float = 0.99) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``lang_pred``, ``score`` and ``accepted``.

    ``known`` has ``text`` and ``lang``; about ``most_known`` of its rows with a
    language at most, drawn at random, are learned from.  ``score`` is the
    calibrated probability of ``lang_pred``, and ``accepted`` tells whether it is
    high enough for ``precision``.  A text that is null or has no letter is
    ``und`` with score 0 and not accepted, as is every text if nothing is
    known.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    sample = settle(draw(known.where("lang is not null").select("text", "lang"), most_known).where(lettered))
    shares = F.pandas_udf(lambda texts: pd.Series([subwords(t).tobytes() for t in texts]), "binary")
    learned = sample.select(shares("text").alias("shares"), "lang").toPandas()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    if not len(learned):
        return rows.select("doc", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    given = np.stack([np.frombuffer(x, dtype=np.float32) for x in learned["shares"]])
    model = spark.sparkContext.broadcast(Classifier(given, learned["lang"].tolist(), precision))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.value.predict(np.stack([subwords(t) for t in texts.iloc[at: at + 1000]])) for at in range(0, len(texts), 1000)]
        return pd.DataFrame({"lang": np.concatenate([x for x, _ in found]), "score": np.concatenate([y for _, y in found])})

    return rows.select("doc", lettered.alias("lettered"), predict("text").alias("found")) \
        .select("doc", F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
                (F.col("lettered") & (F.col("found.score") >= model.value.least_sure)).alias("accepted"))
