"""Name-similarity score: hand-worked vectors, brute-force agreement and properties."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assay.functions.similarity import score_matrix, score_pairs

VECTORS = [("martha", "marhta", 0.922222), ("abc", "abcd", 0.941667), ("abc", "cba", 0.777778),
           ("aab", "abb", 0.8), ("abc", "xyz", 0.0), ("", "", 0.0)]


def slow_score(a: str, b: str) -> float:
    """Direct transcription of the definition, one pair at a time."""
    ca, cb = Counter(a), Counter(b)
    m = sum(min(ca[c], cb[c]) for c in ca)
    if m == 0:
        return 0.0

    def matched(s: str, other: Counter) -> list[bool]:
        seen: Counter = Counter()
        flags = []
        for ch in s:
            seen[ch] += 1
            flags.append(seen[ch] <= other[ch])
        return flags

    fa, fb = matched(a, cb), matched(b, ca)
    t = sum(1 for i in range(min(len(a), len(b))) if fa[i] and fb[i] and a[i] != b[i])
    j = (m / len(a) + m / len(b) + (m - t) / m) / 3
    p = 0
    for x, y in zip(a[:4], b[:4]):
        if x != y:
            break
        p += 1
    return round(j + 0.1 * p * (1 - j), 6)


@pytest.mark.parametrize("a,b,expected", VECTORS)
def test_vectors(a, b, expected):
    assert score_pairs([a], [b])[0] == pytest.approx(expected, abs=1e-9)
    assert score_matrix([a], [b])[0, 0] == pytest.approx(expected, abs=1e-9)


names = st.text(alphabet="abcde 01", max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(names, min_size=1, max_size=6), st.lists(names, min_size=1, max_size=6))
def test_matrix_equals_slow_definition(left, right):
    got = score_matrix(left, right)
    want = np.array([[slow_score(a, b) for b in right] for a in left])
    assert np.allclose(got, want, atol=1e-9)


@settings(max_examples=200, deadline=None)
@given(names, names)
def test_symmetric_and_bounded(a, b):
    ab, ba = score_pairs([a], [b])[0], score_pairs([b], [a])[0]
    assert ab == pytest.approx(ba, abs=1e-9)
    assert 0.0 <= ab <= 1.0
