"""Word shingles as 64-bit hashes that every machine computes alike."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ values >> np.uint64(32)) * _MIX
    values = (values ^ values >> np.uint64(29)) * _MIX
    return values ^ values >> np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbours."""
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = mixed(total + hashes[i : len(hashes) - n + 1 + i])
    return total


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles of a text, A to Z in lower case.

    Words are what ASCII white space separates. A text of fewer words is one
    shingle; one without words has none.
    """
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    if not len(hashes):
        return hashes
    return np.unique(run_hashes(hashes, min(n, len(hashes))))
