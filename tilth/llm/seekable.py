"""Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool reads the
file as a plain concatenation of its frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, seek table size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_CHECKSUM_ENTRY_FORMAT = (
    "<II4x"  # both sizes plus a checksum, if the footer has `_CHECKSUM_FLAG`
)
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic
_CHECKSUM_FLAG = 0x80
_RESERVED_FLAGS = 0x7C


class FrameWriter:
    """Appends compressed frames to a stream. Call `finish` to write the seek table."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames using the file's seek table. `len()` returns the frame count."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        entry_format = (
            _CHECKSUM_ENTRY_FORMAT if flags & _CHECKSUM_FLAG else _ENTRY_FORMAT
        )
        table_size = num_frames * struct.calcsize(entry_format)
        if (
            magic != _SEEKABLE_MAGIC
            or flags & _RESERVED_FLAGS
            or table_size > table_end
        ):
            raise ValueError("the file does not end with a Zstandard seek table")
        entries = struct.iter_unpack(
            entry_format, file.read_at(table_size, table_end - table_size)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Return a frame's decompressed content, verifying its checksum."""
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
