"""Encode and decode WARC 1.1 records as gzip members, and find record boundaries from any byte offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a complete record."""


class Record(NamedTuple):
    """A WARC record with its byte offsets, header fields (keyed by lowercase name) and content block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a single gzip member.

    Null fields are omitted, and spaces and control characters in URIs are percent-encoded.
    """
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None and name.endswith("URI"):
            value = re.sub(
                r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value
            )
        if value is not None:
            lines.append(f"{name}: {value}")
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_FRAMING,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


class Archive:
    """Random-access reader for a ``.warc.gz`` file with one gzip member per record."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def _bytes_at(self, offset: int, count: int) -> bytes:
        buffer_offset = offset - self._buffer_start
        if buffer_offset < 0 or min(
            offset + count, self._size
        ) > self._buffer_start + len(self._buffer):
            self._file.seek(offset)
            self._buffer, self._buffer_start, buffer_offset = (
                self._file.read(max(count, _READ_BYTES)),
                offset,
                0,
            )
        return self._buffer[buffer_offset : buffer_offset + count]

    def record_at(self, start: int) -> Record | None:
        """Return the record at byte offset ``start``, or None if there is no valid record.

        The gzip member must decompress, pass its checksum and have a WARC header with the correct content length.
        """
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._bytes_at(offset, _INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        fields, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal() or int(content_length) != len(block):
            return None
        return Record(start, offset - len(decompressor.unused_data), fields, block)

    def _is_boundary(self, start: int) -> bool:
        """Return whether ``start`` is the offset of a top-level record or the end of the file.

        An archive nested in a payload looks like valid records when deflate stores it uncompressed. However, its
        members are contiguous only up to the end of that stored block, and never reach the end of the file.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self.record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _first_boundary(self, start: int, end: int) -> int | None:
        for offset in range(start, end, _READ_BYTES):
            window = self._bytes_at(
                offset, min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, window):
                if self._is_boundary(offset + match.start()):
                    return offset + match.start()
        return None

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the byte range ``[start, end)``, reading past ``end`` if needed.

        The final check verifies that the next range will recognise its first record, so corruption anywhere
        in the file raises an error in some range instead of silently dropping records.
        """
        offset = self._first_boundary(start, end) if start else 0
        if offset is None:
            return
        while offset < end and (record := self.record_at(offset)):
            yield record
            offset = record.end
        if not self._is_boundary(offset):
            raise CorruptArchiveError(
                f"Damaged record at or shortly after byte {offset}"
            )
