"""Compact ascending integer sequences with successor search (Elias-Fano).

A number's upper part is kept in unary in one bit vector, its lower bits as they are.  The
arrays lie in a memory-mapped temporary file without a name, which ends with its last user.
"""

from __future__ import annotations

import tempfile

import numpy as np

ONE = np.uint64(1)
SLICE = 1 << 16


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only memory-mapped copy of ``values``."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(bits) // 64) * 64 + 64, np.uint8)
    padded[:len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


class EliasFano:
    """The ascending integers ``values``, all below ``top``."""

    def __init__(self, values: np.ndarray, top: int):
        self.size = len(values)
        self.width = max(0, (max(1, top) // max(1, self.size)).bit_length() - 1)
        values = values.astype(np.uint64)
        upper = (values >> np.uint64(self.width)).astype(np.int64)
        unary = np.zeros(self.size + (top >> self.width) + 2, np.uint8)
        unary[upper + np.arange(self.size)] = 1
        self.upper = mapped(_words(unary))
        self.zeros = mapped(np.cumsum(np.bitwise_count(~np.asarray(self.upper)), dtype=np.int64))
        self.ones = mapped(np.cumsum(np.bitwise_count(np.asarray(self.upper)), dtype=np.int64))
        low = np.empty((self.size, self.width), np.uint8)
        for at in range(0, self.size, SLICE):
            low[at:at + SLICE] = values[at:at + SLICE, None] >> np.arange(self.width, dtype=np.uint64) & ONE
        self.low = mapped(_words(low.reshape(-1)))

    def _select(self, rank: np.ndarray, counts: np.ndarray, flip: bool) -> np.ndarray:
        """Position of the ``rank``-th (from 0) one, or zero with ``flip``, of the unary vector."""
        word = np.searchsorted(counts, rank, side="right")
        bits = self.upper[word] ^ np.uint64(0xFFFFFFFFFFFFFFFF if flip else 0)
        left = rank - np.where(word > 0, counts[word - 1], 0)
        place = np.zeros(len(rank), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits >> place & np.uint64((1 << half) - 1)).astype(np.int64)
            later = left >= count
            left = np.where(later, left - count, left)
            place = np.where(later, place + np.uint64(half), place)
        return word * 64 + place.astype(np.int64)

    def _lower(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(np.uint64) * np.uint64(self.width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        rest = np.where(shift > 0, self.low[word + 1] << (np.uint64(63) - shift) << ONE, np.uint64(0))
        return (self.low[word] >> shift | rest) & np.uint64((1 << self.width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        upper = self._select(index, self.ones, False) - index
        return upper << self.width | (self._lower(index).astype(np.int64) if self.width else 0)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first entry not below each value; the size where there is none."""
        upper = values >> self.width
        begin = np.where(upper > 0, self._select(np.maximum(upper, 1) - 1, self.zeros, True) + 1 - upper, 0)
        end = self._select(upper, self.zeros, True) - upper
        low = values.astype(np.uint64) & np.uint64((1 << self.width) - 1)
        while self.width and (open_ := np.flatnonzero(begin < end)).size:  # entries with this upper part
            middle = (begin[open_] + end[open_]) >> 1
            less = self._lower(middle) < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        return begin
