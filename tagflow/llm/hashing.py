"""Rolling hashes over byte and number arrays, all positions at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hash of any slice of an array of unsigned integers, by one polynomial modulo 2**64."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, _BASE, "uint64")
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.back = np.full(n + 1, _BACK, "uint64")
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n + 1, "uint64")
        np.cumsum((values.astype("uint64") + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def all(self, size: int) -> np.ndarray:
        """Hashes of every slice of this size."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])
