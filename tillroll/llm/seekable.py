"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
read the file as a regular stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# The format's magic numbers and the flag indicating that entries include a checksum.
_SKIPPABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY, _FOOTER = "<III", "<IBI"


class SeekableWriter:
    """Append compressed frames to a file. Call ``finish`` to write the seek table."""

    def __init__(self, file: pa.NativeFile, level: int) -> None:
        self._file, self._entries = file, []
        self._compressor = zstandard.ZstdCompressor(level)

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        size = self._file.write(self._compressor.compress(content))
        self._entries.append(
            struct.pack(_ENTRY, size, len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE)
        table = b"".join([*self._entries, footer])
        self._file.write(struct.pack("<II", _SKIPPABLE_FRAME, len(table)) + table)


class SeekableReader:
    """Read individual frames written by ``SeekableWriter``, raising ``ValueError`` on corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        table_end = file.size() - struct.calcsize(_FOOTER)
        footer = (
            file.read_at(struct.calcsize(_FOOTER), table_end) if table_end > 0 else b""
        )
        if not footer.endswith(struct.pack("<BI", _HAS_CHECKSUMS, _SEEKABLE)):
            raise ValueError("the file does not end in a seek table")
        self.n_frames = struct.unpack(_FOOTER, footer)[0]
        table_bytes = self.n_frames * struct.calcsize(_ENTRY)
        table = file.read_at(table_bytes, table_end - table_bytes)
        self._entries = list(struct.iter_unpack(_ENTRY, table))
        self._offsets = [0, *accumulate(size for size, _, _ in self._entries)]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        size, _, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._file.read_at(size, self._offsets[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
