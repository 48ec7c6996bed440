"""From raw documents to shards of training text, in five steps.

Each step works on all that the one before has kept.  Its result is written to
the shared checkpoint folder and read back, so a lost executor costs no more
than the step that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay.llm import decontamination, jobs, mixing, quality, resharding, simhash
from assay.session import scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs, jobs.quality_labels(spark, sf_dir), least=0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.one_per_group(docs, shingle_words=4, distance=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their weights, one and a half times the words in all; a document taken twice comes twice."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their shard (40 of near equal bytes) and their slot in it."""
    return resharding.reshard(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate groups", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows that a training run reads, from the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
