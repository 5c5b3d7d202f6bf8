"""Array helpers for text: hashes of many spans at once, and hash lookups."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread values over 64 bits."""
    v = values.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)
    v *= _MIX
    v ^= v >> _HALF
    v *= _MIX
    v ^= v >> _HALF
    return v


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHash:
    """64-bit polynomial hashes of any spans of a sequence, from running sums.

    Equal spans have equal hashes wherever they stand; two different ones share
    a hash with a probability of about 2**-64.
    """

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def sums(self, values: np.ndarray, spread: bool = True) -> np.ndarray:
        """Running sums over a sequence, one more than its length; ``spread`` mixes its values."""
        n = len(values) + 1
        if n > len(self.up):
            self.up, self.down = powers(_BASE, n), powers(_INVERSE, n)
        out = np.zeros(n, dtype=np.uint64)
        np.cumsum((mixed(values) if spread else values) * self.up[: n - 1], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, end)``; never zero."""
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)) | np.uint64(1)


class Lookup:
    """A hash table from non-zero uint64 keys to numbers, read and filled by arrays."""

    def __init__(self, room: int):
        self.bits = max(8, int(room - 1).bit_length())
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.values = np.full(1 << self.bits, -1, dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table doesn't hold yet."""
        slots, last = self._slots(keys), len(self.keys) - 1
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = free & (self.keys[slots] == keys)
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & last

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where the table has none."""
        slots, last = self._slots(keys), len(self.keys) - 1
        there = self.keys[slots]
        out = np.where(there == keys, self.values[slots], -1)
        live = np.flatnonzero((there != keys) & (there != 0))
        while len(live):
            slots[live] = (slots[live] + 1) & last
            there = self.keys[slots[live]]
            hit = there == keys[live]
            out[live[hit]] = self.values[slots[live[hit]]]
            live = live[~hit & (there != 0)]
        return out


def expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indexes of spans given by start and size, and the span of each index."""
    ends = np.cumsum(sizes)
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(ends[-1] if len(ends) else 0) + (starts - ends + sizes)[which], which
