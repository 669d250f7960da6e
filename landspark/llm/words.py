"""Words of whole text blocks as arrays: boundaries and 64-bit hashes without a Python step per word."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of STEP and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, STEP)], dtype=np.uint64)
        down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
    return up, down


@cache
def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte of a word after A-Z become a-z; 0 for bytes between words.

    Words are runs of digits, letters a-z and bytes from 0x80 up (all characters outside ASCII).
    """
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        values[first : last + 1] = 0
    return values


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of every word of the rows that ``offsets`` mark in ``data``."""
    values = byte_values()[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    with np.errstate(over="ignore"):
        up, down = _powers(1 << max(10, int(len(data)).bit_length()))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * up[: len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
    return starts, ends, hashes, np.searchsorted(offsets, starts, side="right") - 1
