"""Varint (unsigned LEB128) encoding for lists of non-negative integers.

Each byte holds seven bits of a value, least significant first, so small values take fewer bytes.
The high bit is the continuation bit.
"""

import numpy as np
import pyarrow as pa

from talkmart.llm.arrays import sizes_to_offsets
from talkmart.llm.text_blocks import byte_slices, utf8_bytes


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list of integers, delimited by ``offsets``, as one binary value."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = sizes_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions, remaining = starts[:-1], values
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions.compress(has_more) + 1
        remaining = remaining.compress(has_more) >> 7
    return byte_slices(data, starts[offsets]).cast(pa.binary())


def decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode` back into values and offsets."""
    data, byte_offsets = utf8_bytes(pa.concat_arrays([encoded]).cast(pa.large_binary()))
    ends = np.flatnonzero(data <= 0x7F)
    values = data.take(ends).astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for step in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > step)
        values[pending] = (
            values.take(pending) << 7 | data.take(ends.take(pending) - step) & 0x7F
        )
    return values, np.searchsorted(ends, byte_offsets)
