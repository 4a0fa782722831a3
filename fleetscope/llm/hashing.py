"""Hashes of many stretches of one text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=16)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the base and of its inverse modulo 2**64."""
    tables = np.ones((2, 1 << bits), np.uint64)
    tables[0, 1:] = BASE
    tables[1, 1:] = pow(BASE, -1, 1 << 64)
    powers, inverse = np.cumprod(tables, axis=1, dtype=np.uint64)
    return powers, inverse


class Stretches:
    """Hashes stretches of one text; equal bytes have equal 64-bit hashes.

    The bytes times the powers of a base, summed up to each position, give the
    hash of any stretch as one difference.
    """

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:end]`` for each pair."""
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
