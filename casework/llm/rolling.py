"""Fingerprints of all equally long strings of a text, by one pass of prefix sums."""

from __future__ import annotations

import numpy as np

#: An odd multiplier, its inverse modulo 2**64, and a random value per byte.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


class Fingerprints:
    """Strings of one length get equal 64-bit fingerprints when they are equal."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 2 * len(self.powers))
            self.powers, self.inverses = (
                np.cumprod(np.array([1] + [x] * (n - 1), dtype=np.uint64), dtype=np.uint64) for x in (STEP, BACK))

    def prefix(self, data: bytes) -> np.ndarray:
        """Sums from which ``spans`` takes the fingerprint of any part of ``data``."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(VALUES[np.frombuffer(data, dtype=np.uint8)] * self.powers[:len(data)], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (prefix[ends] - prefix[starts]) * self.inverses[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return x ^ (x >> np.uint64(29))

    def windows(self, prefix: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of all strings of ``length``, by start."""
        n = max(0, len(prefix) - length)
        x = (prefix[length:length + n] - prefix[:n]) * self.inverses[:n]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return x ^ (x >> np.uint64(29))
