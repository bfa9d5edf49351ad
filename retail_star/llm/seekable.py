"""Read and write document files in the Zstandard seekable format.

::

    frame, frame, ...   document data; a frame never spans multiple documents
    document table      skippable frame with the ID and frame count of each document
    seek table          skippable frame with each frame's compressed size, decompressed size and checksum, then a footer

Any Zstandard tool can decompress the file to the concatenated document bytes. A reader that understands the tables
gets random access, reading and decompressing only the frames of the requested documents.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from retail_star.llm.arrays import offsets_from_lengths

FRAME_BYTES = 1 << 20

# Magic numbers, footer and table entry layout of the seekable format. The first magic number is for user-defined data.
_DOCUMENT_TABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _FOOTER = "<II", "<IBI"
_FRAME_DTYPE = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_frames", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class SeekableWriter:
    """Write documents to a seekable file. Documents must be added in ascending ID order."""

    def __init__(
        self, stream: BinaryIO, level: int = 1, frame_bytes: int = FRAME_BYTES
    ):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, content: bytes) -> None:
        offsets = range(0, len(content), self._frame_bytes)
        for offset in offsets:
            chunk = content[offset : offset + self._frame_bytes]
            self._put(self._compressor.compress(chunk), chunk)
        self._documents.append((doc_id, len(offsets)))

    def finish(self) -> None:
        """Write the document table and seek table. The file is unreadable without them."""
        doc_table = np.array(self._documents, _DOCUMENT_DTYPE).tobytes()
        self._put(
            _pack_skippable_frame(
                _DOCUMENT_TABLE_MAGIC,
                doc_table + struct.pack("<I", _checksum(doc_table)),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _FRAME_DTYPE).tobytes() + footer,
            )
        )

    def _put(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader exposing a file's sorted ``doc_ids`` and their decompressed byte offsets (``bounds``)."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, *signature = struct.unpack(
            _FOOTER, self._fetch(footer_offset, struct.calcsize(_FOOTER))
        )
        if signature != [_HAS_CHECKSUMS, _FOOTER_MAGIC] or not n_frames:
            raise CorruptFileError("The file does not end with a seek table.")
        seek_table_size = n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._fetch(footer_offset - seek_table_size, seek_table_size), _FRAME_DTYPE
        )
        self._frame_starts = offsets_from_lengths(self._frames["packed"])

        doc_table = self._fetch_frame(n_frames - 1)[struct.calcsize(_HEADER) :]
        if doc_table[-4:] != struct.pack("<I", _checksum(doc_table[:-4])):
            raise CorruptFileError("The document table does not match its checksum.")
        documents = np.frombuffer(doc_table[:-4], _DOCUMENT_DTYPE)
        self._first_frames = offsets_from_lengths(documents["n_frames"])
        self.doc_ids = documents["doc_id"].copy()
        self.bounds = offsets_from_lengths(self._frames["unpacked"])[self._first_frames]

    def read(self, index: int) -> bytes:
        """Return the decompressed content of document ``doc_ids[index]``."""
        return b"".join(
            map(
                self._unpack,
                range(self._first_frames[index], self._first_frames[index + 1]),
            )
        )

    def _unpack(self, frame_index: int) -> bytes:
        _, size, checksum = self._frames[frame_index].item()
        try:
            content = self._decompressor.decompress(self._fetch_frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be unpacked."
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum.")
        return content

    def _fetch_frame(self, frame_index: int) -> bytes:
        return self._fetch(
            int(self._frame_starts[frame_index]),
            int(self._frames["packed"][frame_index]),
        )

    def _fetch(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is shorter than its tables.")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
