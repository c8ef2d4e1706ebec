"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

Any Zstandard tool can decompress the whole file. A reader that uses the trailing seek table can
instead fetch and decompress individual frames. The table's last entry is a skippable frame, ignored
by other tools, that stores JSON metadata about the content.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from wellspark.llm.arrays import sizes_to_offsets

# Magic numbers and binary layouts. A checksum is the low 32 bits of the content's XXH64.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_size", "<u4"), ("content_size", "<u4"), ("checksum", "<u4")]
)

# Frames are small, so sequential reads prefetch the frames that follow.
READ_AHEAD_BYTES = 1 << 20


class CorruptFileError(ValueError):
    """Raised when a file is truncated or does not match its seek table or checksums."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


class SeekableWriter:
    """Writes frames to a stream incrementally, keeping only the seek table in memory."""

    def __init__(self, stream: pa.NativeFile, level: int = 3) -> None:
        self._stream = stream
        self._compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress the content and write it as one frame."""
        self._write(self._compress(content), content)

    def finish(self, metadata: dict) -> None:
        """Write the metadata frame and the seek table, after which the stream can be closed."""
        compressed_metadata = self._compress(json.dumps(metadata).encode())
        self._write(_build_skippable_frame(METADATA_MAGIC, compressed_metadata), b"")
        seek_table = np.array(self._entries, SEEK_ENTRY_DTYPE).tobytes()
        footer = FOOTER.pack(len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader that verifies each frame it reads against the seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._entries = self._read_table()
        self._stored_offsets = sizes_to_offsets(self._entries["stored_size"]).tolist()
        self._fetched_at, self._fetched = 0, b""
        self.content_offsets = sizes_to_offsets(self._entries["content_size"][:-1])
        compressed_metadata = self._stored(len(self._entries) - 1)[
            SKIPPABLE_HEADER.size :
        ]
        self.description = json.loads(self._unpack(compressed_metadata))

    def read(self, frame_index: int) -> bytes:
        """Return the decompressed content of one frame."""
        content = self._unpack(self._stored(frame_index))
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptFileError(f"Frame {frame_index} does not match the seek table")
        return content

    def _read_table(self) -> np.ndarray:
        footer_offset = self._file.size() - FOOTER.size
        if footer_offset < SKIPPABLE_HEADER.size:
            raise CorruptFileError("The file is too short for a seek table")
        num_entries, flags, magic = FOOTER.unpack(
            self._file.read_at(FOOTER.size, footer_offset)
        )
        table_offset = footer_offset - num_entries * SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC) or table_offset < 0:
            raise CorruptFileError("The file does not end in a seek table")
        entries = np.frombuffer(
            self._file.read_at(footer_offset - table_offset, table_offset),
            SEEK_ENTRY_DTYPE,
        )
        if entries["stored_size"].sum() + SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError(
                "The seek table does not add up to the size of the file"
            )
        return entries

    def _stored(self, frame_index: int) -> bytes:
        start, end = self._stored_offsets[frame_index : frame_index + 2]
        if start < self._fetched_at or end > self._fetched_at + len(self._fetched):
            is_sequential = (
                self._fetched_at < start <= self._fetched_at + len(self._fetched)
            )
            size = end - start + (READ_AHEAD_BYTES if is_sequential else 0)
            self._fetched_at, self._fetched = start, self._file.read_at(size, start)
        return self._fetched[start - self._fetched_at : end - self._fetched_at]

    def _unpack(self, frame: bytes) -> bytes:
        try:
            return self._decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"A frame cannot be unpacked: {error}") from error
