"""Vectorized CRC-32 checksums of all space-joined word n-grams in a block of texts."""

import zlib
from collections.abc import Iterator

import numpy as np

from talkmart.llm.text_blocks import Words

_UINT32_MASK = 0xFFFFFFFF
# CRC-32 lookup table: the result of feeding each byte into a zeroed register.
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([n]), _UINT32_MASK) ^ _UINT32_MASK for n in range(256)], np.uint32
)

# Number of leading bytes per word processed in vectorized steps. zlib finishes the few longer words.
_STEPPED_BYTES = 48


def compute_ngram_checksums(
    words: Words, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, yield the CRC of the n-gram ending at each word and a validity mask.

    Each CRC resumes from the register of its (n-1)-gram prefix, so no n-gram strings are built.
    """
    word_lengths = np.minimum(words.ends - words.starts, _STEPPED_BYTES + 1).astype(
        np.uint8
    )
    longest_first = np.argsort(word_lengths, kind="stable")[::-1].copy()
    starts = words.starts[longest_first]
    ends = words.ends[longest_first]
    num_longer_than = len(words) - np.cumsum(
        np.bincount(word_lengths, minlength=_STEPPED_BYTES + 1)
    )
    byte_columns = [
        words.data[starts[: num_longer_than[i]] + i] for i in range(_STEPPED_BYTES)
    ]
    position_in_text = np.arange(len(words)) - np.repeat(
        words.offsets[:-1], np.diff(words.offsets)
    )

    prefix_registers = np.full(len(words), _UINT32_MASK, np.uint32)
    for length in range(1, max_length + 1):
        registers = prefix_registers[longest_first]
        for column in filter(len, byte_columns):
            registers[: len(column)] = _update_crc(registers[: len(column)], column)
        for i in range(num_longer_than[_STEPPED_BYTES]):
            suffix = words.data[starts[i] + _STEPPED_BYTES : ends[i]]
            registers[i] = (
                zlib.crc32(suffix, int(registers[i]) ^ _UINT32_MASK) ^ _UINT32_MASK
            )
        ngram_registers = np.empty_like(registers)
        ngram_registers[longest_first] = registers
        yield ~ngram_registers, position_in_text >= length - 1
        prefix_registers = _update_crc(np.roll(ngram_registers, 1), np.uint8(ord(" ")))


def _update_crc(registers: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC32_TABLE.take(registers.astype(np.uint8) ^ byte) ^ (registers >> 8)
