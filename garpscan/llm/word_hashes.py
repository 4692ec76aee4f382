"""Hashes of words and of windows of consecutive words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word of a UTF-8 text; words are parted by ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every window of ``size`` words, in order of their starts."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for the words from each start up to its end."""
    n = len(words)
    powers, inverse = _powers(1 << n.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=32)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def up_to(factor: int) -> np.ndarray:
        factors = np.full(n, factor, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return up_to(_BASE), up_to(pow(_BASE, -1, 2**64))
