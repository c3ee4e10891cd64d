"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
CACHED_WORDS = 1 << 18
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
MIX = np.uint64(0xFF51AFD7ED558CCD)
HALF = np.uint64(32)


class WordHashes(dict):
    """Hash of each word, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> HALF)) * MIX
    return keys ^ (keys >> HALF)


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingles of the lower-cased (A-Z) text, split at ASCII white space.

    A text of fewer than five words has one shingle, its whole sequence; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    keys = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(keys))
    if not width:
        return keys
    total = np.zeros(len(keys) - width + 1, np.uint64)
    for k in range(width):
        total += keys[k:len(total) + k] * FACTORS[k]
    return np.unique(mixed(total + np.uint64(width)))


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for the whole set; 0 only for the empty one."""
    if not len(shingles):
        return 0
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) or 1
