"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

The low bits of each value are stored verbatim. The high bits identify a bucket and are stored in
unary: a one for each value, and a zero at the end of each bucket. For ``n`` values up to ``u``,
this takes about ``2 + log2(u / n)`` bits per value.
"""

import struct

import numpy as np

from talkmart.llm.arrays import sizes_to_offsets

# The value count and the number of low bits per value.
_HEADER = struct.Struct("<qq")
# Low bits are read eight bytes at a time, so padding keeps the last read in bounds.
_PADDING = 8

# Select lookup table: the position of a byte's n-th set bit, indexed by [byte, n].
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing array of non-negative integers."""
    size = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = max(max_value // max(size, 1), 1).bit_length() - 1
    value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(size, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    high = np.zeros(size + (max_value >> width) + 1, bool)
    high[(values >> width) + np.arange(size)] = True
    low, high = (np.packbits(bits, bitorder="little").tobytes() for bits in (low, high))
    return _HEADER.pack(size, width) + low + bytes(_PADDING) + high


class EliasFano:
    """An encoded sequence. Loading builds a rank index over the high bits but decodes no values."""

    def __init__(self, encoded: np.ndarray) -> None:
        self._size, self._width = _HEADER.unpack(encoded[: _HEADER.size])
        low_bytes = (self._size * self._width + 7) // 8
        self._low = np.ndarray(
            low_bytes + 1, "<i8", encoded, _HEADER.size, strides=(1,)
        )
        self._high = encoded[_HEADER.size + low_bytes + _PADDING :]
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 8 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self._ones_before, indices, "right") - 1
        bit = (
            8 * byte
            + _SELECT_IN_BYTE[self._high[byte], indices - self._ones_before[byte]]
        )
        return (bit - indices) << self._width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        buckets = targets >> self._width
        target_low_bits = targets & (1 << self._width) - 1
        lower = self._bucket_starts(buckets)
        upper = self._bucket_starts(buckets + 1)
        active = np.flatnonzero(lower < upper)
        while len(active):
            left, right = lower[active], upper[active]
            middle = (left + right) >> 1
            is_below_target = self._low_bits(middle) < target_low_bits[active]
            lower[active] = left = np.where(is_below_target, middle + 1, left)
            upper[active] = right = np.where(is_below_target, right, middle)
            active = active[left < right]
        return lower

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1

    def _bucket_starts(self, buckets: np.ndarray) -> np.ndarray:
        zero_rank = np.clip(buckets, 1, self._zeros_before[-1]) - 1
        byte = np.searchsorted(self._zeros_before, zero_rank, "right") - 1
        bit = (
            8 * byte
            + _SELECT_IN_BYTE[~self._high[byte], zero_rank - self._zeros_before[byte]]
        )
        return np.where(buckets > 0, bit - zero_rank, 0)
