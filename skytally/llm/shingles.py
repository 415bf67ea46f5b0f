"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hashes of words, bounded in number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_hashes(text: str, hashes: WordHashes, words_each: int) -> np.ndarray:
    """The distinct shingles of a text in the order of their hashes; fewer words than one needs are one shingle."""
    # Bytes lower A-Z alone and split at blank, tab, line feed, vertical tab, form feed and return alone.
    words = text.encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(h):
        return h
    width = min(words_each, len(h))
    run = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        run = (run ^ h[k : len(h) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)
