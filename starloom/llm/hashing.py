"""Rolling hashes of byte strings, computed with NumPy over blocks of many texts at once."""

from __future__ import annotations

import numpy as np

#: Longest run of bytes that one block of text may hold.
MAX_BLOCK = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, np.iinfo(np.uint64).max, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(MAX_BLOCK + 1, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` reads the hash of any span of the bytes ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the spans from ``start`` to before ``stop``; equal spans have equal hashes wherever they lie."""
    return mix((sums[stop] - sums[start]) * _DOWN[start])


class Table:
    """Finds 64-bit codes in a fixed set, many at once."""

    EMPTY = -1

    def __init__(self, codes: np.ndarray) -> None:
        self.bits = max(4, (4 * len(codes)).bit_length())
        self.keys = np.full(1 << self.bits, self.EMPTY, np.int64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(codes)), self._slots(codes)
        while len(left):
            free = self.keys[slots] == self.EMPTY
            self.keys[slots[free]] = codes[left[free]]
            put = self.keys[slots] == codes[left]
            self.places[slots[put]] = left[put]
            left, slots = left[~put], self._next(slots[~put])

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * np.uint64(_BASE)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code in the set, or -1."""
        slots = self._slots(codes)
        keys = self.keys[slots]
        out = np.where(keys == codes, self.places[slots], -1)
        left = np.flatnonzero((keys != codes) & (keys != self.EMPTY))
        while len(left):
            slots[left] = self._next(slots[left])
            keys = self.keys[slots[left]]
            same = keys == codes[left]
            out[left[same]] = self.places[slots[left[same]]]
            left = left[~same & (keys != self.EMPTY)]
        return out
