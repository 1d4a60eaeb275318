"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers and its three little-endian structures.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # frame count, descriptor, magic


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self._frame.clear()


def read_seek_table(stream: BinaryIO) -> list[int]:
    """Return the file offset of each frame, followed by the end offset of the last frame."""
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    stream.seek(-footer_size, os.SEEK_END)
    frame_count, descriptor, magic = struct.unpack(
        _FOOTER_FORMAT, stream.read(footer_size)
    )
    if magic != _SEEKABLE_MAGIC or descriptor:
        raise ValueError("the file does not end in a plain seek table")
    table_size = frame_count * struct.calcsize(_ENTRY_FORMAT)
    stream.seek(-footer_size - table_size, os.SEEK_END)
    compressed_sizes = (
        size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, stream.read(table_size))
    )
    return list(accumulate(compressed_sizes, initial=0))


def read_frame(stream: BinaryIO, seek_table: list[int], frame_index: int) -> bytes:
    """Read and decompress one frame, verifying its checksum."""
    stream.seek(seek_table[frame_index])
    return zstandard.decompress(
        stream.read(seek_table[frame_index + 1] - seek_table[frame_index])
    )
