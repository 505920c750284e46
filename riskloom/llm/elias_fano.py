"""Elias-Fano coding of non-decreasing integers: near-minimal space with random access.

Each value is split into ``low_bits`` low bits, stored packed, and the rest, stored in
unary in one bit string: value i sets bit (value >> low_bits) + i. The position of the
i-th set bit, found from samples of every SAMPLE-th one, gives the value back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256


@dataclass
class EliasFano:
    """A coded sequence; ``base`` is subtracted from all values."""

    size: int
    base: int
    low_bits: int
    low: np.ndarray  # packed bits
    high: np.ndarray  # packed bits
    samples: np.ndarray  # positions of set bits 0, SAMPLE, 2 * SAMPLE ... in high

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            empty = np.zeros(0, np.uint8)
            return EliasFano(0, 0, 0, empty, empty, np.zeros(0, np.uint64))
        base = int(values[0])
        shifted = (values - base).astype(np.uint64)
        low_bits = max(0, (int(shifted[-1]) // n).bit_length() - 1)
        bits = (shifted[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (shifted >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return EliasFano(
            n, base, low_bits, np.packbits(bits.astype(np.uint8).ravel()), np.packbits(high), ones[::SAMPLE]
        )

    def _value(self, i: int, one: int) -> int:
        start = i * self.low_bits
        window = self.low[start // 8 : (start + self.low_bits + 7) // 8]
        bits = np.unpackbits(window)[start % 8 : start % 8 + self.low_bits]
        low = sum(int(b) << k for k, b in enumerate(bits))
        return self.base + ((one - i) << self.low_bits) + low

    def select(self, i: int) -> int:
        """Value ``i``, reading only the bits between two samples."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        stop = int(self.samples[i // SAMPLE + 1]) if i // SAMPLE + 1 < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8 : stop // 8 + 1])
        ones = np.flatnonzero(bits[start % 8 :])
        return self._value(i, start + int(ones[i % SAMPLE]))

    def values(self) -> np.ndarray:
        """All values."""
        n, k = self.size, self.low_bits
        ones = np.flatnonzero(np.unpackbits(self.high))[:n]
        bits = np.unpackbits(self.low)[: n * k].reshape(n, k).astype(np.int64)
        low = (bits << np.arange(k)).sum(axis=1) if k else 0
        return self.base + ((ones - np.arange(n)) << k) + low

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.base, self.low_bits, len(self.low), len(self.high), len(self.samples)], "<i8")
        return head.tobytes() + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u8").tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data`` and the number of bytes it takes."""
        size, base, low_bits, low, high, samples = (int(x) for x in np.frombuffer(data, "<i8", 6))
        at = 48
        parts = []
        for count, kind in ((low, "u1"), (high, "u1"), (samples, "<u8")):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        return EliasFano(size, base, low_bits, *parts), at
