"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
decompress the whole file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# The format's magic numbers and little-endian layouts.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEK_TABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, content size
_ENTRY = struct.Struct("<II")  # a frame's compressed and decompressed size
_FOOTER = struct.Struct("<IBI")  # frame count, descriptor, magic


class FrameWriter:
    """Appends records to a stream. A record never spans frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEK_TABLE_MAGIC
        )
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SKIPPABLE_FRAME_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
            self._frame = bytearray()


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER.size
        num_frames, descriptor, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_start)
        )
        if (descriptor, magic) != (0, _SEEK_TABLE_MAGIC):
            raise ValueError("The file does not end with a seek table.")
        entries = file.read_at(
            num_frames * _ENTRY.size, footer_start - num_frames * _ENTRY.size
        )
        self._file = file
        self._offsets = [
            0,
            *accumulate(size for size, _ in _ENTRY.iter_unpack(entries)),
        ]
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
