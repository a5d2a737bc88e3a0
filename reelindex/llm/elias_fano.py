"""Monotone number sequences in Elias-Fano form, read through memory-mapped files."""

from __future__ import annotations

import os
import uuid

import numpy as np


def save_array(path: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it whole."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def load_array(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r").view(np.ndarray)


class EliasFano:
    """A non-decreasing sequence of unsigned numbers.

    Each number's low bits are stored as they are, its high bits in unary: bit
    ``high + i`` is set for number ``i``. Counts of set and unset bits before
    each 64-bit word lead to any number, and from any value to its successor.
    """

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, rank: np.ndarray):
        self.low_bits, self.high, self.rank = int(low_bits), high, rank
        self.bytes = np.ndarray((len(low) - 7,), dtype="<u8", buffer=low, strides=(1,))
        self.size = int(rank[1, -1])

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        return cls(*cls.arrays(values))

    @staticmethod
    def arrays(values: np.ndarray) -> tuple:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        low_bits = min(56, max(0, (top // max(1, len(values))).bit_length() - 1))
        low = np.zeros(len(values) * low_bits // 8 + 17, dtype=np.uint8)
        if low_bits:
            rows = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
            packed = np.packbits(rows.astype(np.uint8).ravel(), bitorder="little")
            low[:len(packed)] = packed
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((len(values) + (top >> low_bits) + 2 + 63) // 64 * 64, dtype=np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return np.int64(low_bits), low, high, np.stack([64 * np.arange(len(ones)) - ones, ones])

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        return self.bytes[at >> 3] >> (at & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The position of the ``k``-th bit, from 0, that equals ``bit``."""
        word = np.searchsorted(self.rank[bit], k, "right") - 1
        left = k - self.rank[bit][word]
        bits = self.high[word] if bit else ~self.high[word]
        place = np.zeros(len(k), dtype=np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            over = left >= count
            left = left - count * over
            place += step * over
            bits = np.where(over, bits >> np.uint64(step), bits)
        return word * 64 + place

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        high = (self._select(i, 1) - i).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first position of each value, or -1, by binary search among the numbers with its high bits."""
        found = np.full(len(values), -1, dtype=np.int64)
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        inside = np.flatnonzero(high < self.rank[0, -1] - 1)
        high, low = high[inside], values[inside] & np.uint64((1 << self.low_bits) - 1)
        at = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self._select(high, 0) - high
        last = end.copy()
        open_ = np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + end[open_]) >> 1
            before = self._low(middle) < low[open_]
            at[open_[before]] = middle[before] + 1
            end[open_[~before]] = middle[~before]
            open_ = open_[at[open_] < end[open_]]
        here = np.flatnonzero(at < last)
        here = here[self._low(at[here]) == low[here]]
        found[inside[here]] = at[here]
        return found


def save_sequence(path: str, values: np.ndarray) -> None:
    for name, part in zip(("bits", "low", "high", "rank"), EliasFano.arrays(values)):
        save_array(f"{path}.{name}.npy", np.asarray(part))


def load_sequence(path: str) -> EliasFano:
    return EliasFano(*(load_array(f"{path}.{name}.npy") for name in ("bits", "low", "high", "rank")))
