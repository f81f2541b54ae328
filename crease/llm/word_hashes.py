"""64-bit hashes of the words and word n-grams of many texts at once, on the raw UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: An odd base of the polynomial over a word's bytes, and its inverse modulo 2^64.
_BASE = 0xD1342543DE82EF95
_BACK = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Byte classes: 0 separates words; other classes start a new word where they change.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[32, *range(9, 14)]] = 0
BY_SPACE_AND_PUNCTUATION = BY_SPACE.copy()
BY_SPACE_AND_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "_"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 20:
            _powers[base] = known
    return known[:n]


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = BY_SPACE, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, words before each text): words are runs of one byte class, never over two texts.

    ``fold`` reads A-Z as a-z.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    cut = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:n])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(((LOWER[data] if fold else data) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BACK, n)[starts]), np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, firsts: np.ndarray, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of n words, runs before each text).

    A text of fewer than n words, but at least one, counts as a single run if ``short``, else as none.
    """
    counts = np.diff(firsts)
    runs = np.maximum(counts - n + 1, (counts > 0) if short else 0)
    before = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(before[-1]) - before[:-1][text] + firsts[:-1][text]
    end, out = firsts[1:][text], np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = mix(out + _STEP) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(out), before


def distinct(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct hashes of each text, how many come before each text)."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else hashes[:0], np.concatenate([[0], np.cumsum(sizes)])
