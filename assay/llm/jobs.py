"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``.

Each job applies one operator to its whole table with the settings a training
run uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm import alignment, decontamination, language, lattice, mixing, packing, quality, repeats, resharding, simhash, suffix_model
from assay.llm.words import hash_share


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's 4-word SimHash and the group of documents within 4 bits of each other."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, sources weighing 3, 1, 2 in turn."""
    taken = mixing.copies(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return taken.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "doc.source", "copies")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved to 40 shards of near equal bytes, read back from the shards."""
    placed = resharding.reshard(_table(spark, folder, "documents"), shards=40)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + resharding.OVERHEAD
    return placed.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to others of its label at a cosine of 0.93 or more, and the group they form."""
    return lattice.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.93)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a suffix tree learned from six sevenths of them, beside a unigram model."""
    docs, held_out = _table(spark, folder, "documents"), hash_share(F.col("doc_id"), 7) == 2
    return suffix_model.score(docs, ~held_out).withColumn("held_out", held_out) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, label)``: the quality labels, without the fifth of the documents held out for testing."""
    return _table(spark, folder, "labels").where(hash_share(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, and the decision at 0.3."""
    scored = quality.score(_table(spark, folder, "documents"), quality_labels(spark, folder))
    return scored.select("doc.doc_id", (hash_share(F.col("doc.doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of those whose language is known."""
    docs, held_out = _table(spark, folder, "documents"), hash_share(F.col("doc_id"), 3) == 1
    found = language.identify(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc.doc_id", (hash_share(F.col("doc.doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one document."""
    return repeats.repeated_passages(_table(spark, folder, "documents"), least_words=50)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model meet in each document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document goes when all are packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", size=2048, end=0)
