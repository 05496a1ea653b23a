"""Read and write files in the Zstandard seekable format, with one frame per document.

A file contains the document frames, a skippable frame of document ids, and the seek table. Any
Zstandard tool decompresses it to the concatenated document bytes. The seek table stores each
frame's compressed and decompressed sizes and the low 32 bits of the XXH64 of its content.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, binary layouts and checksum flag defined by the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_CHECKSUM_FLAG = 0x80

# The ids frame stores an id and a null flag per document, followed by a checksum of all entries.
_IDS_MAGIC = 0x184D2A50
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _build_ids_frame(id_bytes: bytes) -> bytes:
    return _build_skippable_frame(
        _IDS_MAGIC, id_bytes + _checksum(id_bytes).to_bytes(4, "little")
    )


class FrameWriter:
    """Streams documents to ``sink``. Call ``finish`` to complete the file."""

    def __init__(self, sink: BinaryIO, level: int = 3) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        """Compress one document and append it as a separate frame."""
        self._append(self._compressor.compress(content), content)
        self._documents.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        """Write the ids frame and the seek table."""
        self._append(
            _build_ids_frame(np.array(self._documents, _DOCUMENT_DTYPE).tobytes()), b""
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        self._sink.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads the seek table and document ids on construction, and document frames on demand.

    Attributes:
        documents: Each frame's ``doc_id`` and ``is_null``.
        sizes: Each frame's decompressed size.
    """

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        footer_offset = source.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("The file doesn't end in a seek table.")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._starts = (
            np.cumsum(self._entries["stored"], dtype=np.int64) - self._entries["stored"]
        )

        ids_frame = self._stored(num_frames - 1)
        id_bytes = ids_frame[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) : -4]
        if ids_frame != _build_ids_frame(id_bytes):
            raise CorruptFileError("The document ids don't match their checksum.")
        self.documents = np.frombuffer(id_bytes, _DOCUMENT_DTYPE)
        self.sizes = self._entries["size"][:-1].astype(np.int64)
        self._decompressor = zstandard.ZstdDecompressor()

    def content(self, frame_index: int) -> bytes:
        """Return one document's decompressed bytes after validating their size and checksum."""
        try:
            content = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} can't be decompressed."
            ) from error
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptFileError(f"Frame {frame_index} doesn't match its checksum.")
        return content

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._starts[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is cut short.")
        self._source.seek(offset)
        return self._source.read(num_bytes)
