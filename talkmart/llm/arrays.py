"""NumPy helpers for ragged arrays, stored as a flat array of values plus group offsets."""

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from group offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_by_size(chunks: Iterable[Sized], target_size: int) -> Iterator[list]:
    """Yield lists of chunks totalling about ``target_size`` elements, and always at least one."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= target_size:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan along the last axis. ``combine`` must be associative.

    Combines adjacent pairs, scans them recursively, then fills in the remaining positions. This
    takes O(n) work in O(log n) array operations.
    """
    count = items.shape[-1]
    if count < 2:
        return items
    pairs = prefix_scan(combine(items[..., : count - 1 : 2], items[..., 1::2]), combine)
    scanned = np.empty_like(items)
    scanned[..., 0] = items[..., 0]
    scanned[..., 1::2] = pairs
    scanned[..., 2::2] = combine(pairs[..., : (count - 1) // 2], items[..., 2::2])
    return scanned
