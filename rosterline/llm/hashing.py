"""Polynomial hashes of any part of a byte string, from one pass over it."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(1 << max(n, 1 << 16).bit_length(), base, np.uint64)
        held[0] = 1
        _POWERS[base] = held = np.cumprod(held, dtype=np.uint64)
    return held[:n]


class PrefixHash:
    """Hashes of all prefixes of ``data``; the hash of any part follows from two of them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def part(self, start: np.ndarray, length) -> np.ndarray:
        """Hash of ``length`` bytes from each ``start``; equal parts hash alike wherever they stand."""
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))
