"""Find benchmark items inside documents, with built-in SQL functions alone.

1. Where a document and an item share a shingle, the item is laid over the
   document, and a window of the item's own size is cut out there.  A window
   that shares no shingle with an item has no similarity to it.
2. Window and item are compared by SimHash.  A fingerprint is cut into one
   block more than bits may differ, so two within the radius agree on a block.
3. What is left is verified: shingles in common over shingles in either, each
   weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.llm.words import WORD_PATTERN, join_small, lower_ascii, settle

#: Bits in which fingerprints of similar windows may differ; a similarity of 0.8 makes about 10 of 64 differ.
RADIUS = 21
#: Begins the key of a row that has no ``doc_id``.
UNNAMED = "text:"


def shingles(words: Column, size: int) -> Column:
    """The hash of every run of ``size`` words, in order; none if there are fewer words."""
    def runs(w: Column) -> Column:
        found = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, found).otherwise(F.array().cast("array<bigint>"))

    # As a lambda's argument the words are split once; named inside it, they would be split again for every run.
    return F.transform(F.array(words), runs)[0]


def simhash(hashes: Column) -> Column:
    """The bitwise majority of an array of hashes."""
    def bit(b: int) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, b).bitwiseAND(F.lit(1)).cast("int"))
        return F.when(votes * 2 > F.size(hashes), F.lit((1 << b) - (1 << 64 if b == 63 else 0))).otherwise(F.lit(0)).cast("long")

    return reduce(lambda a, b: a.bitwiseOR(b), [bit(b) for b in range(64)])


def blocks(mark: Column, radius: int) -> Column:
    """The fingerprint's bits in ``radius + 1`` blocks, each marked with its place."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << b - a) - 1)) * (radius + 1) + i
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of hashes, repeats counting."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def _hashed(rows: DataFrame, key: str, shingle_words: int) -> DataFrame:
    words = rows.where("text is not null").select(key, F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    return words.select(key, shingles(F.col("words"), shingle_words).alias("hashes"))


def _document() -> Column:
    """A row's ``doc_id`` as text, or a digest of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit(UNNAMED), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)))


def _held(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8, radius: int = RADIUS) -> DataFrame:
    known = settle(_hashed(items, "item_id", shingle_words).distinct()).where(F.size("hashes") > 0)
    parts = settle(known.select("item_id", F.size("hashes").alias("size"), F.posexplode("hashes").alias("item_at", "hash")))
    keyed = docs.select(_document().alias("document"), "text")
    run = _hashed(keyed, "document", shingle_words).select("document", F.size("hashes").alias("length"), F.posexplode("hashes").alias("at", "doc_hash"))
    laid = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("length") - F.col("size")))
    places = join_small(run, parts, F.col("doc_hash") == F.col("hash")).select("document", "item_id", "size", laid.alias("start")).distinct()
    by_doc = settle(places.groupBy("document").agg(F.collect_list(F.struct("item_id", "size", "start")).alias("places")))

    cut = F.transform("places", lambda p: F.struct(p["item_id"].alias("item_id"), p["start"].alias("start"),
                                                   F.slice("hashes", p["start"] + 1, p["size"]).alias("window")))
    # Few documents share a word run with an item; only those are hashed again and moved.
    matched = join_small(keyed, by_doc.select(F.col("document").alias("of")), F.col("document") == F.col("of"), "left_semi")
    windows = settle(_hashed(matched, "document", shingle_words).join(by_doc, "document")
                     .select("document", F.explode(cut).alias("one")).select("document", "one.*")
                     .withColumn("mark", simhash(F.col("window"))))
    own = known.select(F.col("item_id").alias("of"), "hashes", simhash(F.col("hashes")).alias("item_mark"))
    near = F.arrays_overlap(blocks(F.col("mark"), radius), blocks(F.col("item_mark"), radius)) \
        & (F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= radius)
    found = join_small(windows, settle(own), (F.col("item_id") == F.col("of")) & near) \
        .select("document", "item_id", "start", (F.size("window") + shingle_words - 1).alias("n_words"), similarity(F.col("window"), F.col("hashes")).alias("similarity")) \
        .where(F.col("similarity") >= least)
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return found.groupBy("document", "item_id").agg(best.alias("best")).select("document", "item_id", "best.*")


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, least: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, item_id, start, n_words, similarity)``: the most similar window of each document for each item it holds.

    ``start`` counts words from 0.  Case (A-Z) and white space are ignored.
    Texts that are null or shorter than a shingle hold nothing and are held by
    nothing.  Rows that repeat a ``doc_id`` or an ``item_id`` count as one, with
    the best window of all; rows without a ``doc_id`` count as one if their
    texts are equal.  Empty tables give an empty result.
    """
    doc_id = F.when(F.col("document").startswith(UNNAMED), None).otherwise(F.col("document")).cast(docs.schema["doc_id"].dataType)
    return _held(docs, items, shingle_words, least, radius).select(doc_id.alias("doc_id"), "item_id", "start", "n_words", "similarity")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    held = settle(_held(docs, items).select(F.col("document").alias("_held")).distinct())
    return join_small(docs, held, _document() == F.col("_held"), "left_anti")
