"""Score texts with a probabilistic suffix tree.

The tree predicts the next character of a normalised text (lower case, single
spaces, one end mark) from a context of up to ``DEPTH`` bytes.  A context is
kept if what follows it diverges from what its shorter suffix predicts.  A
character is scored in the longest kept context that ends before it, smoothed
by the shorter ones.

The tree is a table that grows with the corpus, and no machine holds it whole.
It has every string of the training texts, and those of the texts to score with
a count of 0.  Texts are scored in chunks: what a chunk's distinct strings are
worth is looked up by a join and brought to the chunk's texts.

Beside it stands a unigram model of whole words, the base that a model has to
beat.  Only words above a fixed share are sent to every task; all others are
looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assay.llm.words import settle
from assay.session import scratch_dir

DEPTH = 5
#: Least share of all tokens for a word to be sent to every task.
LEAST_WORD = 2e-6
#: Nats that a context must save on the training texts to be kept.
LEAST_GAIN = 3.0
#: Characters that are counted or scored at once, those whose strings are looked up together, and counted words that a task holds.
CHUNK, LOOKED_UP, HELD = 1 << 20, 1 << 24, 1 << 21
#: No word has white space, so the mark that ends each text can't be taken for one.
END = b"\n"
_START = "\0" * (DEPTH - 1) + " "
#: Texts whose characters are added up at once at most (their number takes 16 bits), and rows handed on at once.
TEXTS, ROWS = 1 << 16, 1 << 16


def _low(size: int) -> np.uint64:
    return np.uint64((1 << 8 * size) - 1)


def read_words(texts: pa.Array) -> pa.Array:
    """The words of each text, A-Z in lower case; null for null and blank texts."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(trimmed), 0), pa.scalar(None, trimmed.type), trimmed))


def windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the ``DEPTH`` before it, as one number, over all texts; and how many each text has."""
    texts = pc.fill_null(pc.binary_join(words, " "), "")
    streams = pc.binary_join_element_wise(_START, texts, END.decode(), "")
    lengths = pc.binary_length(streams).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.zeros(lengths.sum() + 7 - DEPTH, dtype=np.uint8)  # so that 8 bytes can be read from every place
    codes[: lengths.sum()] = np.frombuffer(streams.buffers()[-1], dtype=np.uint8, count=lengths.sum())
    packed = np.ndarray(lengths.sum() - DEPTH, ">u8", codes, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))
    inside = np.ones(len(packed), dtype=bool)
    for back in range(1, DEPTH + 1):  # windows that reach over from one text into the next
        inside[np.cumsum(lengths)[:-1] - back] = False
    return packed[inside], lengths - DEPTH


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Where to cut the texts into pieces of about ``CHUNK`` characters and at most ``TEXTS`` texts."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = before = 0
    while start < len(texts):
        end = min(int(np.searchsorted(reached, before + CHUNK)) + 1, start + TEXTS, len(texts))
        yield slice(start, end)
        start, before = end, reached[end - 1]


def add_up(words: pa.Array, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each text's windows, of which ``keys`` has every one, in order.

    Sorted together with the number of their text, equal windows are looked up once.
    """
    seen, lengths = windows(words)
    seen = np.sort(seen << np.uint64(16) | np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths))
    text = (seen & np.uint64(TEXTS - 1)).astype(np.int64)
    seen >>= np.uint64(16)
    first = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
    found = values[np.searchsorted(keys, seen[first])]
    return np.bincount(text, np.repeat(found, np.diff(np.append(first, len(seen)))), minlength=len(lengths))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows from a compressed table of their own; a checkpoint of as many rows takes several times the room."""
    folder = scratch_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the table that they were for is written, instead of piling up until the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


@contextmanager
def in_chunks(docs: DataFrame, learned_from: Column) -> Iterator[DataFrame]:
    """``(row, chunk, learned, doc_id, text)``, written once: neighbouring rows share a chunk of about ``LOOKED_UP`` bytes.

    The table is bucketed by chunk, so that grouping by it moves no text.  Its
    name leaves the catalog with the context.
    """
    @F.pandas_udf("long")
    def place(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        before = 0
        for sizes in parts:
            reached = before + sizes.cumsum()
            before = int(reached.iloc[-1]) if len(sizes) else before
            yield (reached - sizes) // LOOKED_UP

    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    table = f"texts_{uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), (F.spark_partition_id().cast("long") * (1 << 32) + place(size)).alias("chunk"),
                F.coalesce(learned_from, F.lit(False)).alias("learned"), "doc_id", "text") \
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").sortBy("chunk") \
        .option("compression", "zstd").option("path", scratch_dir(spark, "texts")).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def count_corpus(texts: DataFrame) -> DataFrame:
    """``(chunk, string, word, n)``: how often each character window and each word occurs in texts that are learned from.

    One of ``string`` and ``word`` is null.  Windows are counted by chunk, and
    those of other texts come with 0.
    """
    schema = pa.schema([("chunk", pa.int64()), ("string", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, strings, times, current = [], [], [], None

        def string_rows() -> Iterator[pa.RecordBatch]:
            keys, place = np.unique(np.concatenate(strings), return_inverse=True)
            n = np.bincount(place, np.concatenate(times)).astype(np.int64)
            return pa.table([pa.repeat(current, len(keys)), keys.astype(np.int64), pa.nulls(len(keys), pa.binary()), n], schema=schema).to_batches(ROWS)

        def word_rows() -> Iterator[pa.RecordBatch]:
            found = pa.concat_tables(words).group_by("word", use_threads=False).aggregate([("n", "sum")])
            return pa.table([pa.repeat(-1, len(found)), pa.nulls(len(found), pa.int64()), found["word"], found["n_sum"]], schema=schema).to_batches(ROWS)

        for batch in batches:
            for chunk in batch["chunk"].unique():
                if chunk != current and strings:
                    yield from string_rows()
                    strings, times = [], []
                current = chunk
                inside = batch.filter(pc.equal(batch["chunk"], chunk))
                for learned in inside["learned"].unique().to_pylist():
                    texts = inside.filter(pc.equal(inside["learned"], learned))["text"]
                    lists = read_words(texts)
                    for piece in pieces(texts):
                        keys, n = np.unique(windows(lists[piece])[0], return_counts=True)
                        strings.append(keys)
                        times.append(n * int(learned))
                    if learned:
                        kinds, n = lists.flatten().cast(pa.binary()).value_counts().flatten()
                        words.append(pa.table({"word": kinds, "n": n}))
                        words.append(pa.table({"word": pa.array([END]), "n": pa.array([len(texts)])}))
                if sum(map(len, words)) > HELD:
                    yield from word_rows()
                    words = []
        if strings:
            yield from string_rows()
        if words:
            yield from word_rows()

    return texts.select("chunk", "learned", "text").mapInArrow(counted, "chunk long, string long, word binary, n long")


def grow(strings: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """``(string, p)``: the probability of the last character of each string after those before it.

    ``strings`` has each ``string`` of ``DEPTH + 1`` bytes with its count ``n``, in one row or several; with 0
    it is only looked up.  Each length is joined to the next shorter one, and
    no string has more than 256 others of its context or suffix beside it.
    """
    whole = _written(strings.groupBy("string").agg(F.sum("n").alias("n")), "strings")
    ends = F.array(*[F.struct(F.lit(k).alias("length"), F.col("string").bitwiseAND(F.lit(int(_low(k + 1)))).alias("string")) for k in range(DEPTH)])
    shorter = _written(whole.select(F.explode(ends).alias("part"), "n").groupBy("part").agg(F.sum("n").alias("n"))
                       .select("part.length", "part.string", "n"), "endings")
    beside = W.partitionBy("context")
    found = None
    for length in range(DEPTH + 1):
        counted = whole if length == DEPTH else shorter.where(F.col("length") == length)
        level = counted.select("string", "n", F.col("string").bitwiseAND(F.lit(int(_low(length)))).alias("suffix"))
        level = level.withColumn("shorter", F.lit(1 / 256)) if found is None \
            else level.join(found.select(F.col("string").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        level = level.select("string", "n", "shorter", F.shiftright("string", 8).alias("context"))
        # Each kind of next character counts once more, for the shorter context.
        level = level.withColumn("total", F.sum("n").over(beside)).withColumn("kinds", F.count_if(F.col("n") > 0).over(beside)) \
            .withColumn("own", F.when(F.col("total") > 0, (F.col("n") + F.col("kinds") * F.col("shorter")) / (F.col("total") + F.col("kinds")))
                        .otherwise(F.col("shorter"))) \
            .withColumn("gain", F.sum(F.col("n") * F.log(F.col("own") / F.col("shorter"))).over(beside))
        kept = F.lit(True) if length == 0 else F.col("gain") >= least_gain
        found = level.select("string", F.when(kept, F.col("own")).otherwise(F.col("shorter")).alias("p"))
    return found


def score(docs: DataFrame, learned_from: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Learns from the rows for which ``learned_from`` is true and scores all of
    them.  Scores are log10 probabilities of the whole text; ``base_score`` is
    the unigram model's with one added to each count.  Null and blank texts are
    the end token alone.  Repeated rows are scored each.  Without training rows
    every character is equally likely.  An empty table gives an empty result.
    """
    with _shuffles_freed(docs.sparkSession), in_chunks(docs, learned_from) as texts:
        return _score(texts)


def _score(texts: DataFrame) -> DataFrame:
    spark = texts.sparkSession
    counts = _written(count_corpus(texts), "counts")
    words = settle(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= tokens * LEAST_WORD).select(F.col("word").cast("binary"), F.log10(F.col("n") + 1).alias("log")).toPandas()
    shared = spark.sparkContext.broadcast((list(map(bytes, common["word"])), common["log"].to_numpy(np.float64)))
    strings = counts.where("string is not null")
    worth = strings.select("chunk", "string").join(grow(strings).select("string", F.log10("p").cast("float").alias("log")), "string")

    def scored(rows: pa.Table, worth: pa.Table) -> pa.Table:
        texts, strings = rows["text"].combine_chunks(), worth["string"].to_numpy()
        order = np.argsort(strings)
        keys, values = strings[order].astype(np.uint64), worth["log"].to_numpy()[order].astype(np.float64)
        lists = read_words(texts)
        n_words = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        text, flat = np.repeat(np.arange(len(texts)), n_words), lists.flatten().cast(pa.binary())
        place = pc.fill_null(pc.index_in(flat, pa.array(shared.value[0], pa.binary())), -1).to_numpy(zero_copy_only=False)
        known = place >= 0
        n_common = np.bincount(text[known], minlength=len(texts))
        rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_words - n_common)).astype(np.int32), flat.filter(pa.array(~known)))
        return pa.table({"row": rows["row"], "doc_id": rows["doc_id"], "n_tokens": n_words.astype(np.int64) + 1, "n_common": n_common,
                         "common": np.bincount(text[known], shared.value[1][place[known]], minlength=len(texts)).astype(np.float64),
                         "score": np.concatenate([add_up(lists[piece], keys, values) for piece in pieces(texts)]), "rare": rare})

    kind = texts.schema["doc_id"].dataType.simpleString()
    read = _written(texts.select("chunk", "row", "doc_id", "text").groupBy("chunk").cogroup(worth.groupBy("chunk"))
                    .applyInArrow(scored, f"row long, doc_id {kind}, n_tokens long, n_common long, common double, score double, rare array<binary>"), "scored")
    # The end token is known if any text was learned from.
    ends = words.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    looked_up = read.select("row", F.explode("rare").alias("word")).join(words, "word") \
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("found"))
    base = F.col("common") + F.coalesce("found", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))
    return read.drop("rare").join(looked_up, "row", "left") \
        .select("doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
