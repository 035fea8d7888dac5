"""Elias-Fano coding of an ascending sequence of offsets, with selection of any of them without decoding the rest."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
#: Set bits are counted ahead for blocks of so many bytes of the upper half.
BLOCK_BYTES = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class EliasFano:
    """n ascending values below or equal to `top` in about n * (2 + log2(top / n)) bits.

    The lower bits of each value are stored as they are. The upper parts are one bit string, in which value i sets
    bit (upper part + i); finding the i-th set bit gives the upper part back.
    """

    def __init__(self, n: int, top: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.n, self.top, self.low_bits, self.low, self.high = n, top, low_bits, low, high
        padded = np.zeros(-(-len(high) // BLOCK_BYTES) * BLOCK_BYTES, np.uint8)
        padded[: len(high)] = _ONES[high]
        self.before = np.concatenate([[0], np.cumsum(padded.reshape(-1, BLOCK_BYTES).sum(1, dtype=np.int64))])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).reshape(-1), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        return cls(n, top, low_bits, low, np.packbits(bits, bitorder="little"))

    def _lower(self, first: int, count: int) -> np.ndarray:
        a, b = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a]
        scale = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(count, self.low_bits).astype(np.uint64) * scale).sum(1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value i; reads one block of the upper half."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES], bitorder="little")
        at = block * BLOCK_BYTES * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        return ((at - i) << self.low_bits) | int(self._lower(i, 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        at = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        return (at << self.low_bits) | self._lower(0, self.n).astype(np.int64)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.top, self.low_bits) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, top, low_bits = _HEAD.unpack_from(data)
        rest = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        cut = -(-n * low_bits // 8)
        return cls(n, top, low_bits, rest[:cut], rest[cut:])
