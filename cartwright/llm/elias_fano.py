"""Elias-Fano code for rising numbers, such as document boundaries.

Each number is split: its low bits are packed side by side, and its high part
is written in unary into one bit vector. ``n`` numbers up to ``u`` take about
``2 + log2(u / n)`` bits each, and any of them is found by a select on the bit
vector, helped by a running count of set bits per 64-bit block.
"""

from __future__ import annotations

import numpy as np


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")


class EliasFano:
    def __init__(self, count: int, low_width: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_width, self.low, self.high = count, low_width, low, high
        padded = np.zeros(-(-len(high) // 8) * 8, np.uint8)
        padded[: len(high)] = high
        self._blocks = padded.view("<u8")
        self._ones = np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: whole numbers that never fall, from 0."""
        values = np.asarray(values, np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(count, 1)).bit_length() - 1)
        low = _pack(values & np.uint64((1 << width) - 1), width) if width else np.zeros(0, np.uint8)
        marks = np.zeros((top >> width) + count + 1, np.uint8)
        marks[(values >> np.uint64(width)).astype(np.int64) + np.arange(count)] = 1
        return cls(count, width, low, np.packbits(marks, bitorder="little"))

    def __getitem__(self, i: int) -> int:
        """The number at place ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self._ones, i, side="right"))
        before = int(self._ones[block - 1]) if block else 0
        bits = int(self._blocks[block])
        for _ in range(i - before):
            bits &= bits - 1
        high = block * 64 + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_width
        chunk = int.from_bytes(self.low[start // 8 : (start + self.low_width + 7) // 8].tobytes(), "little")
        return high << self.low_width | chunk >> start % 8 & (1 << self.low_width) - 1

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        high = (places - np.arange(self.count)).astype(np.int64)
        if not self.low_width:
            return high
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_width]
        low = bits.reshape(self.count, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return high << self.low_width | low
