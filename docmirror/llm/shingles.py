"""Word shingles of a text as sorted 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

from functools import cache

import numpy as np

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BLOCK = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    grown = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, b)]), dtype=np.uint64)
             for b in (_ODD, _ODD_INVERSE)]
    return grown[0], grown[1]


def word_hashes(text: str) -> np.ndarray:
    """A hash per word; words are runs of bytes other than ASCII white space, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(BLOCK, 1 << (len(data) - 1).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64)])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    n = min(words, len(hashes))
    if not n:
        return hashes
    runs = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        runs = mixed(runs * _ODD + hashes[i: len(hashes) - n + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash: per coordinate the smallest of the shingles' hashes under that coordinate's order."""
    keys = np.random.default_rng(5).integers(0, 2**64, size, dtype=np.uint64) | np.uint64(1)
    lowest = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at: at + 4096]
        for i, key in enumerate(keys):
            x = part * key
            lowest[i] = min(lowest[i], (x ^ (x >> np.uint64(32))).min())
    return lowest
