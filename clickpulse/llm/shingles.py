"""Word shingles of a text as numpy arrays of 64-bit hashes.

Words are runs of letters, digits and underscores, in lower case. A gram is
a run of ``size`` words; a text with fewer words has one gram made of all of
them, and a text without words (or a null text) has none.
"""

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
GRAM_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Word to hash. Remembers up to ``limit`` words, which only saves time."""

    limit = 500_000

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


_HASHES = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    words = WORD.findall(text.lower()) if text else []
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that comparing them is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, size: int = GRAM_WORDS) -> np.ndarray:
    """One hash per gram, in text order."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += words[k : n + k]
    return mix(out)


def hash_factors(count: int, seed: int) -> np.ndarray:
    """Odd multipliers, one per min-hash function."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def min_hashes(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the grams, in bounded memory."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 2048):
        np.minimum(least, (factors[:, None] * grams[i : i + 2048]).min(axis=1), out=least)
    return least
