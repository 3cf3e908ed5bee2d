"""Words and hashed word shingles of texts."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered until ``max_entries`` are held."""

    def __init__(self, max_entries: int = 1_000_000):
        super().__init__()
        self.max_entries = max_entries

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.max_entries:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def shingle_hashes(tokens: list[bytes], width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles; a shorter text is one shingle."""
    if not tokens:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(width, len(values))
    n = len(values) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ values[i : i + n]) * MULTIPLIER
        mixed ^= mixed >> SHIFT
    mixed *= MIXER
    return np.unique(mixed ^ (mixed >> SHIFT))
