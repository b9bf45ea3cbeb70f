"""Hashes of many stretches of a byte array at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Any byte among ASCII white space.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Each byte with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class StretchHash:
    """Hashes of stretches ``[start, end)`` of byte arrays; equal bytes give equal hashes in every process."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of ``data``, one more than its bytes, for ``of``."""
        if len(self.powers) <= len(data):
            n = 2 * len(data) + 1
            steps = np.full(n, _BASE), np.full(n, _INVERSE)
            for s in steps:
                s[0] = 1
            self.powers, self.inverses = (np.multiply.accumulate(s) for s in steps)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[:len(data)])])

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))
