"""Encode and parse single WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CHUNK_BYTES = 4096
_MAX_HEADER_BYTES = 64 << 20


class WarcRecord(NamedTuple):
    """A parsed record. ``fields`` has lowercase keys, and ``end`` is the file offset of the next record."""

    fields: dict[str, str]
    block: bytes
    end: int

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _parse_header(header: bytes) -> tuple[dict[str, str], int] | None:
    """Return the header fields and content length, or None if the header is malformed."""
    if not _VERSION_LINE_PATTERN.match(header):
        return None
    lines = [
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:]
    ]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    length = fields.get("content-length", "")
    return (
        (fields, int(length))
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def _read_plain_record(
    file: BinaryIO, offset: int, file_size: int, with_block: bool
) -> WarcRecord | None:
    buffer = file.read(_CHUNK_BYTES)
    while (
        _VERSION_LINE_PATTERN.match(buffer)
        and _BLANK_LINE not in buffer
        and len(buffer) < min(_MAX_HEADER_BYTES, file_size - offset)
    ):
        if b"\r\n" + PLAIN_MAGIC in buffer:
            return None
        buffer += file.read(len(buffer))
    header, separator, _ = buffer.partition(_BLANK_LINE)
    if not separator or not (parsed := _parse_header(header)):
        return None
    fields, length = parsed
    block_start = offset + len(header) + len(_BLANK_LINE)
    if block_start + length + len(_BLANK_LINE) > file_size:
        return None
    file.seek(block_start if with_block else block_start + length)
    block = file.read(length) if with_block else b""
    return (
        WarcRecord(fields, block, file.tell())
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _read_compressed_record(file: BinaryIO, with_block: bool) -> WarcRecord | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    try:
        while not decompressor.eof and (chunk := file.read(_CHUNK_BYTES)):
            part = decompressor.decompress(chunk)
            if with_block or not any(parts):
                parts.append(part)
    except zlib.error:
        return None
    content = b"".join(parts)
    end = file.tell() - len(decompressor.unused_data)
    if not decompressor.eof or not content.startswith(PLAIN_MAGIC):
        return None
    if not with_block:
        return WarcRecord({}, b"", end)
    header, _, body = content.partition(_BLANK_LINE)
    fields, length = _parse_header(header) or ({}, 0)
    return (
        WarcRecord(fields, body[:length], end)
        if fields and body[length:] == _BLANK_LINE
        else None
    )


def read_record_at(
    file: BinaryIO, offset: int, file_size: int, with_block: bool = True
) -> WarcRecord | None:
    """Parse the record at ``offset``, or return None if no complete record starts there.

    A parsed record may still be nested in another record's payload. If ``with_block`` is False, only use its ``end``.
    """
    file.seek(offset)
    compressed = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    file.seek(offset)
    return (
        _read_compressed_record(file, with_block)
        if compressed
        else _read_plain_record(file, offset, file_size, with_block)
    )
