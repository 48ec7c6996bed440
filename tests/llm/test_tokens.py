"""Token alignment, sequence packing and hard negatives against brute force on small rows that the tests make up."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assay.llm import alignment, negatives, packing
from assay.llm.vocabulary import byte_bpe, pieces

DOCS = "doc_id long, text string, pairs string, length string"
TEXTS = ["The cat sat on the mat.", "unbelievable antidisestablishmentarianism 12345", "The cat sat on the mat.", None, "", "Z\u00fcrich \u4e2d\u6587 \U0001f600",
         "two  spaces\tand tabs", "<|endoftext|> plain", " ", "a " * 3000, "half \u00bd"]


@pytest.fixture(scope="session")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def slow_groups(text, files):
    """The groups of one text, found one token at a time."""
    (_, bytes_a), (model, bytes_b) = byte_bpe(files[0]), pieces(files[1])
    reader = Tokenizer.from_file(files[0])
    reader.encode_special_tokens = True
    a = reader.encode(" " + text, add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    if not text or any(b"".join(c[i] for i in ids) != (" " + text).encode() for c, ids in ((bytes_a, a), (bytes_b, b))):
        return []
    groups, left, right, ends = [], [], [], [0, 0]
    while a or b:
        side = 0 if ends[0] <= ends[1] else 1
        token = (a, b)[side].pop(0)
        ends[side] += len((bytes_a, bytes_b)[side][token])
        (left, right)[side].append(token)
        if ends[0] == ends[1]:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_brute_force(spark, files):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)], DOCS).repartition(3)
    links = {i: [(a, b) for left, right in slow_groups(t, files) for a in left for b in right] for i, t in enumerate(TEXTS)}
    held = Counter(pair for own in links.values() for pair in set(own))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    found = {r.doc_id: r for r in alignment.align(docs, *files).collect()}
    for i, text in enumerate(TEXTS):
        groups = slow_groups(text, files)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert found[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert (found[i].n_links, found[i].n_best, found[i].count_sum) == (
            len(links[i]), sum(held[p] == highest[p[0]] for p in links[i]), sum(held[p] for p in links[i]))
    assert sum(bool(links[i]) for i in links) >= 7
    assert alignment.align(docs.where("false"), *files).count() == 0


def test_packing_places_every_token_once(spark, files):
    texts = [*TEXTS, "a b c " * 40, *(f"word{i} " * (i % 37) for i in range(200))]
    docs = spark.createDataFrame([(i % 205, t, "", "") for i, t in enumerate(texts)], DOCS).repartition(5)
    rows = packing.pack(docs, files[0], size=64).collect()
    reader = Tokenizer.from_file(files[0])
    ids = [np.array([*reader.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    want = Counter((i % 205, n, 0 if n == 0 else (len(x) - 1) % 64 + 1 + 64 * (n - 1)) for i, x in enumerate(ids) for n in range(-(-len(x) // 64)))
    assert Counter((r.doc_id, r.piece, r.start) for r in rows) == want
    whole = {i: x for i, x in enumerate(ids) if i < 205 and i + 205 >= len(texts)}
    for r in rows:
        if r.doc_id in whole:
            assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start: r.start + r.length].tobytes())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = [offset + length for offset, length in sorted(held)]
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 64 + 1
    assert packing.pack(docs.where("false"), files[0]).count() == 0


def test_least_squares_finds_repeats_that_fit():
    patterns = packing.exact_patterns(np.array([2, 3, 5, 8]), 10)
    assert sorted(map(tuple, patterns.tolist())) == [(5, 3, 2), (5, 5, 0), (8, 2, 0)]
    counts = np.bincount([5] * 70 + [3] * 30 + [2] * 50 + [8] * 20, minlength=10)
    fitted = dict(zip(map(tuple, patterns.tolist()), packing.fit_repeats(patterns, counts, steps=2000)))
    assert fitted == pytest.approx({(5, 3, 2): 30, (5, 5, 0): 20, (8, 2, 0): 20}, abs=0.01)


def slow_negatives(rows, anchors):
    out = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        ranked = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows)
        for minus, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [(i, -s) for s, i, other in ranked if other != label and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1 << 15, 1 << 11), (70, 8)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ROWS", blocks[0])
    monkeypatch.setattr(negatives, "ANCHORS", blocks[1])
    make = np.random.default_rng(4)
    centres = make.integers(-60, 60, (6, 12))
    rows = [(i, i % 4, (centres[i % 6] + make.integers(-30, 30, 12)).tolist()) for i in range(300)] + [(300 + i, 1, centres[0].tolist()) for i in range(20)] \
        + [(330, 2, [0] * 12), (331, 77, centres[1].tolist())]
    odd = [(900, None, [1] * 12), (910, 1, None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    want = slow_negatives(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(want) > 300 and sorted(map(tuple, found)) == want
    assert negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_vectors_with_odd_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(negatives.whole_numbers("v").alias("w")).collect()
    assert [r.w for r in found] == [[128, -1], None, None, None, None, None]
