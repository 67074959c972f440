"""Words and their hashes, shared by the operators that compare texts.

A word is a run of characters other than space and the ASCII controls 9-13,
with A-Z lower-cased and every other character left as it is.  Both rules are
those of ``bytes.split`` and ``bytes.lower``, so texts travel as UTF-8 bytes
and are never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def split_words(raw: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for a missing or blank text."""
    return raw.lower().split() if raw else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(columns: list[np.ndarray]) -> np.ndarray:
    """Order-dependent hash of several equally long hash columns."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = mix(total * _GOLDEN + column)
    return total


def prefix_hashes(hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length from 1 to ``longest``, the hashes of all runs of so many words."""
    total = np.zeros(len(hashes), np.uint64)
    for length in range(1, min(longest, len(hashes)) + 1):
        total = mix(total[:len(hashes) - length + 1] * _GOLDEN + hashes[length - 1:])
        yield total


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    return np.unique(combine([hashes[i:len(hashes) - size + 1 + i] for i in range(size)]))
