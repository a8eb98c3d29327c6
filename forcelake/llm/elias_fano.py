"""Elias-Fano encoding: stores n sorted integers up to u in about ``2 + log2(u / n)`` bits each, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<IBI")
_BLOCK_BITS = 512


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Low bits are packed in ``low``; value i with high part h sets bit ``h + i`` of ``high``.

    ``ranks`` counts the set bits before each block of ``high``, so that finding the i-th one reads a single block.
    """

    count: int
    low_bits: int
    ranks: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers."""
        values = np.asarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must not decrease.")
        low_bits = (
            max((int(values[-1]) // len(values)).bit_length() - 1, 0)
            if len(values)
            else 0
        )
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        high_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(
            (int(high_positions.max(initial=0)) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        high.flat[high_positions] = True
        popcounts = high.sum(axis=1)
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            len(values), low_bits, ranks, np.packbits(high, axis=1), np.packbits(bits)
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the whole sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"Places must be from 0 to {self.count - 1}.")
        blocks = np.searchsorted(self.ranks, indices, "right") - 1
        local_ranks = np.unpackbits(self.high[blocks], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        high_positions = blocks * _BLOCK_BITS + (
            local_ranks > (indices - self.ranks[blocks])[:, None]
        ).argmax(axis=1)
        low_positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = ((self.low[low_positions >> 3] >> (7 - (low_positions & 7))) & 1).astype(
            np.uint64
        )
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (
            (high_positions - indices).astype(np.uint64) << np.uint64(self.low_bits)
        ) | low

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.ranks))
        return header + self.ranks.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple[EliasFano, int]:
        """Deserialize the sequence at ``offset`` and return it with its end offset."""
        count, low_bits, n_blocks = _HEADER.unpack_from(data, offset)
        ranks = np.frombuffer(data, "<u4", n_blocks, offset := offset + _HEADER.size)
        high = np.frombuffer(
            data, np.uint8, n_blocks * _BLOCK_BITS // 8, offset := offset + ranks.nbytes
        )
        low = np.frombuffer(
            data, np.uint8, (count * low_bits + 7) // 8, offset := offset + high.nbytes
        )
        return (
            cls(count, low_bits, ranks, high.reshape(n_blocks, -1), low),
            offset + low.nbytes,
        )
