"""SimHash groups, embedding groups, repeated passages and benchmark items against brute force on small made-up rows."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from assay.llm import components, decontamination, lattice, quality, repeats, simhash
from assay.session import limit_batches

DOCS = "doc_id long, text string, source string, n string"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_groups_equal_brute_force():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
    marks = np.unique(np.concatenate([base, base ^ np.uint64(0b1011), base ^ np.uint64(0b1111 << 40), base ^ np.uint64(0b11111 << 20)]))
    first = simhash.groups_within(marks, 4)
    for i, one in enumerate(marks):
        near = np.nonzero(np.bitwise_count(marks ^ one) <= 4)[0]
        assert set(first[near]) == {first[i]}


def test_simhash_handles_odd_rows(spark):
    text = prose(1, 300)
    rows = [(5, text, "a", "x"), (2, text.upper(), "b", "x"), (2, text, "b", "x"), (9, None, None, None), (8, " \t", "a", ""), (7, prose(2, 300), "a", "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(2, 2), (2, 2), (5, 2), (7, 7), (8, 8), (9, 8)]
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [2, 2, 7, 8]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_documents_without_an_id_are_neither_lost_nor_doubled(spark):
    text = prose(1, 3000)
    near = text.replace(text.split()[7], "other", 1)
    rows = [(None, text, "a", "x"), (None, near, "b", "x"), (None, prose(2, 300), "c", "x"), (4, prose(3, 300), "d", "x"), (None, prose(3, 300), "e", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = simhash.one_per_group(docs)
    sources = sorted(r.source for r in kept.collect())
    assert sources in (["a", "c", "d"], ["b", "c", "d"]) and kept.columns == docs.columns


def test_a_benchmark_item_is_found_without_an_id(spark):
    item = prose(20, 30)
    docs = spark.createDataFrame([(None, f"{prose(1, 50)} {item}", "", ""), (None, prose(3, 200), "", ""), (3, prose(4, 20), "", "")], DOCS)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()] == [(None, 1)]
    assert sorted(r.text for r in decontamination.without_items(docs, items).collect()) == sorted([prose(3, 200), prose(4, 20)])


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((30, 16))
    vectors = np.concatenate([base, base + 0.15 * draw.standard_normal(base.shape), base[:5], 2 * base[:3]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 30 % 2) for i, v in enumerate(vectors)] \
        + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, base[0].tolist(), None), (905, [], 0)]
    found = {r.vec_id: r for r in lattice.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    links = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels)).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_repeated_passages_are_found_to_the_word(spark):
    passage = prose(9, 60)
    rows = [(1, f"{prose(1, 40)} {passage} {prose(2, 30)}", "", ""), (2, f"{passage.upper()} {prose(3, 80)}", "", ""),
            (3, prose(4, 200), "", ""), (4, None, "", ""), (5, "short", "", "")]
    found = repeats.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(1, 40, 100), (2, 0, 60)]


def shared_by_brute_force(rows, least=50):
    """Every word of a run of ``least`` words that two documents have, as ``(doc_id, position)``."""
    owners = {}
    texts = [(i, text.lower().split()) for i, text, *_ in rows]
    for i, words in texts:
        for at in range(len(words) - least + 1):
            owners.setdefault(tuple(words[at: at + least]), set()).add(i)
    return {(i, at + k) for i, words in texts for at in range(len(words) - least + 1)
            if len(owners[tuple(words[at: at + least])]) > 1 for k in range(least)}


def covered(found):
    return {(r.doc_id, at) for r in found.collect() for at in range(r.start, r.end)}


def test_passages_are_found_among_many_that_share_fewer_words(spark):
    notice = prose(30, 45).split()
    rows = []
    for pair in range(20):  # 5 words before the notice and the notice itself, in two documents each
        passage = " ".join([prose(1000 + pair, 5), *notice])
        rows += [(2 * pair + side, f"{prose(2000 + 2 * pair + side, 30)} {passage} {prose(3000 + 2 * pair + side, 30)}", "", "") for side in (0, 1)]
    rows += [(100 + i, f"{prose(4000 + i, 30)} {' '.join(notice)} {prose(5000 + i, 30)}", "", "") for i in range(60)]
    want = shared_by_brute_force(rows)
    assert len(want) == 40 * 50 and covered(repeats.repeated_passages(spark.createDataFrame(rows, DOCS))) == want


def test_a_line_repeated_many_times_is_found_however_tasks_are_cut(spark):
    line = prose(40, 10)
    rows = [(i, " ".join([line] * 300), "", "") for i in (1, 2)]
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        found = repeats.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    finally:
        spark.conf.set(merged, before)
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(1, 0, 3000), (2, 0, 3000)]


def test_benchmark_items_are_found_and_clean_documents_left(spark):
    item, other = prose(20, 30), prose(21, 25)
    docs = spark.createDataFrame([(1, f"{prose(1, 50)}\n{item.upper()}\t{prose(2, 9)}", "", ""), (2, prose(3, 200), "", ""), (3, None, "", ""),
                                  (4, " ".join(item.split()[:12]) + " " + prose(5, 50), "", ""), (5, f"{other} end", "", "")], DOCS)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "two words")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found) == [(1, 1, 50, 1.0), (5, 2, 0, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [2, 3, 4]


def test_whole_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = spark.range(2500).coalesce(1).selectExpr("id as doc_id", "string(id) as text")
    batch_size = F.pandas_udf(lambda texts: pd.Series([len(texts)] * len(texts)), "long")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, label int")
    for function in (lambda: simhash.near_duplicates(docs), lambda: quality.score(docs, labels)):
        spark.conf.unset(setting)
        function()
        assert docs.select(batch_size("text").alias("n")).agg(F.max("n")).first()[0] == 1000
    spark.conf.set(setting, "10")
    limit_batches(spark)
    assert spark.conf.get(setting) == "10"
    spark.conf.unset(setting)
