"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_LINE = 16 << 20
COMPRESSION_LEVEL = 4

# A gzip header whose `sl` extra field stores the member's compressed and uncompressed lengths.
# It lets a reader seek to the next record, and other gzip readers ignore it.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_TRAILER_FORMAT = "<II"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_HEADER_READ_AHEAD = 512


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Encode one record, omitting null headers and percent-encoding header control characters."""
    lines = [
        re.sub(
            r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), f"{name}: {value}"
        ).encode()
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"\r\n".join([VERSION, *lines]) + BLANK_LINE + block + BLANK_LINE
    if not compress:
        return record
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    length = _MEMBER_HEADER_BYTES + len(compressed) + _TRAILER_BYTES
    member_header = struct.pack(
        _MEMBER_HEADER_FORMAT, _GZIP_WITH_EXTRA, _SKIP_LENGTHS, length, len(record)
    )
    return (
        member_header
        + compressed
        + struct.pack(_TRAILER_FORMAT, zlib.crc32(record), len(record))
    )


def scan_records(
    file: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers, and optionally the content block, of each record matching `predicate`.

    Header names are lowercased. Headers are parsed first so that unneeded blocks can be skipped.
    Skipped blocks are decompressed only if a gzip file does not store its member lengths.
    """
    while member_header := file.read(_MEMBER_HEADER_BYTES):
        position = file.tell() - len(member_header)
        magic, extra, length, _ = struct.unpack(
            _MEMBER_HEADER_FORMAT, member_header.ljust(_MEMBER_HEADER_BYTES)
        )
        if (magic, extra) != (
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS,
        ) or length <= _MEMBER_HEADER_BYTES:
            file.seek(position)
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if magic[:2] == b"\x1f\x8b"
                else file
            )
            yield from _scan_stream(stream, predicate, with_blocks)
            return
        record = io.BufferedReader(_InflateReader(file), _HEADER_READ_AHEAD)
        headers = _read_headers(record)
        if headers and predicate(headers):
            yield headers, _read_block(record, headers) if with_blocks else None
        file.seek(position + length - _TRAILER_BYTES)
        if len(file.read(_TRAILER_BYTES)) < _TRAILER_BYTES:
            raise WarcFormatError("A record is cut off")


def _scan_stream(
    stream: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    while headers := _read_headers(stream):
        is_match = predicate(headers)
        if is_match and with_blocks:
            yield headers, _read_block(stream, headers)
            continue
        stream.seek(int(headers["content-length"]), io.SEEK_CUR)
        _read_record_terminator(stream)
        if is_match:
            yield headers, None


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(MAX_HEADER_LINE)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcFormatError(f"Expected a record, found {line[:40]!r}")
    headers: Headers = {}
    name = ""
    while (
        text := stream.readline(MAX_HEADER_LINE).decode(errors="replace").rstrip("\r\n")
    ):
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip(" \t")
        else:
            field, _, value = text.partition(":")
            name = field.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise WarcFormatError("A record has no length")
    return headers


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    block = stream.read(int(headers["content-length"]))
    _read_record_terminator(stream)
    return block


def _read_record_terminator(stream: BinaryIO) -> None:
    if not stream.read(1).isspace():
        raise WarcFormatError("A record is cut off or has a wrong length")


class _InflateReader(io.RawIOBase):
    """Reader that lazily decompresses raw DEFLATE data from a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise WarcFormatError("A record is cut off")
        buffer[: len(data)] = data
        return len(data)
