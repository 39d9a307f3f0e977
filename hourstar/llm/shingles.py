"""Hashes of byte ranges and word shingles, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[name]) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (xor-shift and multiply steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums of bytes times powers, from which the hash of any range follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal ranges have equal hashes wherever they stand."""
    sums = _sums(data)
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts])


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every place on."""
    sums = _sums(data)
    return mix((sums[size:] - sums[:-size]) * _power("down", _INVERSE, len(data) + 1)[: len(data) - size + 1])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word: runs of letters, digits and non-ASCII characters, in lower case."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD_BYTE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    return range_hashes(data, starts, ends)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n`` words; a shorter text is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(total)]
    return np.unique(mix(total))
