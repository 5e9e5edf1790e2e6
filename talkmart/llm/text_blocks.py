"""Process and tokenize text with NumPy in blocks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from talkmart.llm.arrays import sizes_to_offsets, find_run_offsets
from talkmart.llm.workers import ship_package

# Intermediate arrays use tens of bytes per byte of text, so this bounds a worker's memory.
BLOCK_BYTES = 1 << 20

# Lookup tables for the two tokenization modes, marking the UTF-8 bytes that can be part of a word.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, block) pairs without splitting any text. Nulls become empty strings."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(find_run_offsets(byte_offsets // block_bytes).tolist()):
        # Copy the slice, because Arrow's string kernels misread a slice that has been cast.
        yield slice(start, end), pa.concat_arrays([texts[start:end]]).cast(
            pa.large_string()
        )


def map_blocks(
    text: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of texts in an Arrow UDF. It must return one value per text."""
    ship_package(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _rows, texts in iter_blocks(batch, block_bytes):
                yield function(texts)

    return process_blocks(text.cast("string"))


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte offset of each text."""
    _validity, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of byte ranges as differences of prefix sums."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(data) + 1, base, np.uint64))

    sums = compute_powers(_HASH_BASE)
    sums[1:] *= data + np.uint16(1)
    np.cumsum(sums, out=sums)
    return (sums[ends] - sums[starts]) * compute_powers(pow(_HASH_BASE, -1, 1 << 64))[
        starts
    ]


def code_point_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, stored as byte ranges of ``data``."""

    data: np.ndarray  # concatenated bytes, with a line feed after each text
    text_offsets: np.ndarray  # byte offset of each text in data
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # offset of each text's words in starts and ends

    @classmethod
    def of(cls, texts: pa.LargeStringArray, is_word_byte: np.ndarray) -> Self:
        """Tokenize texts into maximal runs of the bytes marked in ``is_word_byte``."""
        empty = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        data, text_offsets = utf8_bytes(
            pc.binary_join_element_wise(texts, empty, line_feed)
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        boundaries = np.zeros(2 * len(self) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        return byte_slices(self.data, boundaries).take(np.arange(1, len(boundaries), 2))
