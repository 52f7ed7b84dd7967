"""Words and word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SIZE = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word: A-Z lower-cased, words parted by ASCII white space."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for every five words in a row; a shorter text is one shingle, no words are none."""
    if len(words) < SIZE:
        return mix(np.sum(words * FACTORS[: len(words)], keepdims=True, dtype=np.uint64) + np.uint64(len(words))) if len(words) else words
    n = len(words) - SIZE + 1
    return mix(sum((words[i : i + n] * FACTORS[i] for i in range(1, SIZE)), words[:n] * FACTORS[0]))
