"""Word and word-sequence hashes, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: An odd multiplier for rolling hashes, and its inverse, both modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(text: str | None, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each run of characters other than ASCII white space.

    ``fold_case`` lower-cases A-Z only. Null has no words.
    """
    raw = (text or "").encode()
    words = (raw.lower() if fold_case else raw).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, by first word; empty if there are fewer."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    starts = len(words) - width + 1
    return mixed((sums[width:] - sums[:starts]) * _powers(INVERSE, starts))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word sequences of ``width``.

    A text of fewer words, but not none, is one sequence.
    """
    words = word_hashes(text, fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words
