"""Words and shingles of texts as 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_PLACE = np.array([xxhash.xxh3_64_intdigest(f"place {i}") | 1 for i in range(SHINGLE_WORDS)], np.uint64)


class WordHashes(dict):
    """The hash of each word, remembered until ``limit`` different words were seen."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words of a text.

    Words are split at ASCII white space and A-Z is lower-cased. A text of one to
    four words has one shingle, all of it; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs += found[i:i + count] * _PLACE[i]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
