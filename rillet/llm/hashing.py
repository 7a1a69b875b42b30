"""Hashes of many byte ranges of one text at once."""

from __future__ import annotations

import numpy as np

BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)
# A random 64-bit number for each byte value.
BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)

_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between calls."""
    if not _POWERS or len(_POWERS[0][0]) < size:
        length = max(1 << 16, 1 << (size - 1).bit_length())
        both = []
        for base in (BASE, INVERSE):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[:] = [(both[0], both[1])]
    return _POWERS[0]


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit numbers, one for each value; ``salt`` chooses the function."""
    x = values ^ np.uint64((salt * 0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHashes:
    """64-bit hashes of any ranges of ``raw``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, raw: bytes) -> None:
        values = BYTES[np.frombuffer(raw, np.uint8)]
        powers, self.inverse = _powers(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values * powers[: len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hashes of the ranges of ``length`` bytes that start at each byte."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + n] - self.sums[:n]) * self.inverse[:n] + np.uint64(length))
