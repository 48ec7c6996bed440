"""Vectorised name-similarity scores used inside Spark tasks.

The linkage score is a Jaro-Winkler variant with no match window:

* ``m`` is the size of the multiset intersection of the two strings' characters
  (the k-th occurrence of a character matches when the other string has at
  least k of it);
* ``t`` counts positions ``i`` below both lengths where ``a[i]`` is among the
  first ``count_b(a[i])`` occurrences in ``a``, ``b[i]`` among the first
  ``count_a(b[i])`` occurrences in ``b``, and ``a[i] != b[i]`` (not halved);
* ``j = (m/|a| + m/|b| + (m - t)/m) / 3``, or 0 when ``m = 0``;
* ``score = j + 0.1 * p * (1 - j)`` with ``p`` the common prefix length, at most 4;
* rounded to 6 decimal places.

``score_matrix`` scores every pair of two string lists with numpy
broadcasting (one Spark task scores one block pair); ``score_pairs`` scores
aligned pairs row by row.
"""

from __future__ import annotations

import numpy as np

PREFIX_CAP = 4
PREFIX_WEIGHT = 0.1
DECIMALS = 6


def _encode(strings: list[str], vocab: dict[str, int]):
    """Codes (n x L, -1 padded), occurrence ranks (1-based) and per-symbol counts (n x K)."""
    n = len(strings)
    lengths = np.fromiter((len(s) for s in strings), dtype=np.int32, count=n)
    width = int(lengths.max()) if n else 0
    codes = np.full((n, max(width, 1)), -1, dtype=np.int32)
    ranks = np.zeros((n, max(width, 1)), dtype=np.int32)
    rows = np.repeat(np.arange(n), lengths)
    positions = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbols = np.fromiter((vocab[ch] for s in strings for ch in s), dtype=np.int64, count=len(rows))
    codes[rows, positions] = symbols
    held = rows * (len(vocab) + 1) + symbols
    by_symbol = np.argsort(held, kind="stable")  # a string's occurrences of one symbol side by side, in order
    counts = np.bincount(held, minlength=n * (len(vocab) + 1)).astype(np.int32)
    runs = counts[counts > 0]
    ranks[rows[by_symbol], positions[by_symbol]] = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + 1
    return codes, ranks, counts.reshape(n, len(vocab) + 1), lengths


def _vocab(*lists: list[str]) -> dict[str, int]:
    chars = sorted({ch for strings in lists for s in strings for ch in s})
    return {ch: i for i, ch in enumerate(chars)}


def _finish(m, t, p, la, lb):
    with np.errstate(divide="ignore", invalid="ignore"):
        j = (m / la + m / lb + (m - t) / m) / 3.0
    j = np.where(m == 0, 0.0, j)
    return np.round(j + PREFIX_WEIGHT * p * (1.0 - j), DECIMALS)


def score_matrix(left: list[str], right: list[str], row_block: int = 256) -> np.ndarray:
    """Scores of every (left, right) pair as a len(left) x len(right) array.

    Left rows are taken shortest first and right columns longest first, so at
    each character position the pairs where both strings still have a
    character form one rectangle of the block; the transposition count only
    touches that rectangle.
    """
    out = np.zeros((len(left), len(right)), dtype=np.float64)
    if not left or not right:
        return out
    vocab = _vocab(left, right)
    pad = len(vocab)  # padding symbol: counts column that is always zero
    cols = np.argsort([-len(s) for s in right], kind="stable")
    b_codes, b_ranks, b_counts, lb = _encode([right[i] for i in cols], vocab)
    b_codes = np.where(b_codes < 0, pad, b_codes)
    b_counts_t = np.ascontiguousarray(b_counts.T)  # symbol x column
    b_present = b_counts.any(axis=0)
    inside_b = [int(np.count_nonzero(lb > p)) for p in range(int(lb.max()) + 1)]
    order = np.argsort([len(s) for s in left], kind="stable")
    for start in range(0, len(left), row_block):
        idx = order[start:start + row_block]
        a_codes, a_ranks, a_counts, la = _encode([left[i] for i in idx], vocab)
        a_codes = np.where(a_codes < 0, pad, a_codes)
        a_counts_t = np.ascontiguousarray(a_counts.T)
        m = np.zeros((len(idx), len(right)), dtype=np.int32)
        for k in np.flatnonzero(a_counts.any(axis=0) & b_present):
            m += np.minimum(a_counts_t[k][:, None], b_counts_t[k][None, :])
        t = np.zeros_like(m)
        for p in range(min(int(la.max()), int(lb.max()))):
            r0, c1 = int(np.searchsorted(la, p, side="right")), inside_b[p]
            ca, cb = a_codes[r0:, p], b_codes[:c1, p]
            a_ok = a_ranks[r0:, p][:, None] <= b_counts_t[ca, :c1]
            b_ok = b_ranks[:c1, p][None, :] <= a_counts[r0:][:, cb]
            t[r0:, :c1] += a_ok & b_ok & (ca[:, None] != cb[None, :])
        prefix = np.zeros_like(m)
        still = np.ones(m.shape, dtype=bool)
        for p in range(min(PREFIX_CAP, a_codes.shape[1], b_codes.shape[1])):
            inside = (p < la)[:, None] & (p < lb)[None, :]
            still &= inside & (a_codes[:, p][:, None] == b_codes[:, p][None, :])
            prefix += still
        scores = _finish(m.astype(np.float64), t.astype(np.float64), prefix.astype(np.float64),
                         la[:, None].astype(np.float64), lb[None, :].astype(np.float64))
        out[idx[:, None], cols[None, :]] = scores
    return out


def score_pairs(left: list[str], right: list[str]) -> np.ndarray:
    """Scores of aligned pairs ``(left[i], right[i])``."""
    n = len(left)
    if n == 0:
        return np.zeros(0, dtype=np.float64)
    vocab = _vocab(left, right)
    pad = len(vocab)
    a_codes, a_ranks, a_counts, la = _encode(left, vocab)
    b_codes, b_ranks, b_counts, lb = _encode(right, vocab)
    m = np.minimum(a_counts, b_counts).sum(axis=1)
    rows = np.arange(n)
    t = np.zeros(n, dtype=np.int64)
    prefix = np.zeros(n, dtype=np.int64)
    still = np.ones(n, dtype=bool)
    span = min(a_codes.shape[1], b_codes.shape[1])
    for p in range(span):
        ca = np.where(a_codes[:, p] < 0, pad, a_codes[:, p])
        cb = np.where(b_codes[:, p] < 0, pad, b_codes[:, p])
        inside = (p < la) & (p < lb)
        a_ok = a_ranks[:, p] <= b_counts[rows, ca]
        b_ok = b_ranks[:, p] <= a_counts[rows, cb]
        same = ca == cb
        t += inside & a_ok & b_ok & ~same
        if p < PREFIX_CAP:
            still &= inside & same
            prefix += still
    return _finish(m.astype(np.float64), t.astype(np.float64), prefix.astype(np.float64), la.astype(np.float64),
                   lb.astype(np.float64))
