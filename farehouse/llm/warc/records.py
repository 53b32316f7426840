"""Encode and decode WARC records. Headers are parsed eagerly and content blocks are read lazily.

In a compressed archive, each record is a gzip member. Members written by this module store their
compressed size in the conventional `sl` extra field, so a reader can seek past a block without
decompressing it. Blocks in uncompressed archives are skipped by length, and blocks in other gzip
files are decompressed and discarded.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# A gzip header with one 8-byte extra field, `sl`: the member size and the uncompressed record size.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_SIZES_STRUCT = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + _MEMBER_SIZES_STRUCT.size
_MAX_LINE_BYTES = 1 << 24
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


class Record:
    """A WARC record with headers keyed by lowercase name. Valid only until the next record is read."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        self.headers, self._stream = headers, stream
        if not headers.get("content-length", "").isdecimal():
            raise WarcError("A record has no valid Content-Length")
        self.unread = int(headers["content-length"])

    def read_block(self) -> bytes:
        block = self._stream.read(self.unread)
        if len(block) < self.unread:
            raise WarcError("The last record is cut short")
        self.unread = 0
        return block


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record, gzip-compressed at `level` or uncompressed if `level` is None.

    Control characters in headers are percent-encoded.
    """
    fields = [f"{name}: {value}" for name, value in headers.items()]
    if not "".join(fields).isprintable():
        fields = [
            _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", field)
            for field in fields
        ]
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}\r\n\r\n"])
    record = b"".join([header.encode(), block, b"\r\n\r\n"])
    if level is None:
        return record
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = _MEMBER_SIZES_STRUCT.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + _MEMBER_SIZES_STRUCT.size, len(record)
    )
    trailer = _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    return b"".join([_SIZED_MEMBER_PREFIX, sizes, compressed, trailer])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, compressed or uncompressed."""
    size, position = file.seek(0, io.SEEK_END), 0
    while position < size:
        file.seek(position)
        header = file.read(_MEMBER_HEADER_BYTES)
        file.seek(position)
        if len(header) < _MEMBER_HEADER_BYTES or not header.startswith(
            _SIZED_MEMBER_PREFIX
        ):
            yield from _read_sequentially(
                gzip.open(file) if header.startswith(b"\x1f\x8b") else file
            )
            return
        length = _MEMBER_SIZES_STRUCT.unpack_from(header, len(_SIZED_MEMBER_PREFIX))[0]
        position += length
        if position > size or length <= _MEMBER_HEADER_BYTES:
            raise WarcError("The last record is cut short")
        if record := _read_header(
            io.BufferedReader(_GzipMemberReader(file, length), 1024)
        ):
            yield record


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into header and body. The body keeps its transfer encoding."""
    separator = re.search(rb"\r?\n\r?\n", block)
    header, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return header.decode("latin-1"), body


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO, length: int):
        self._file, self._left = file, length
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._left, 1 << 14))
                self._left -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise WarcError("A compressed record is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_sequentially(stream: BinaryIO) -> Iterator[Record]:
    while record := _read_header(stream):
        yield record
        if record.unread:
            stream.seek(record.unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise WarcError("The last record is cut short")


def _read_header(stream: BinaryIO) -> Record | None:
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_LINE_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"Expected a record, found {line[:40]!r}")
    headers, name = {}, None
    while (field := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not field.endswith("\n"):
            raise WarcError("A record's header is cut short")
        if name and field[0] in " \t":
            headers[name] += " " + field.strip()
        else:
            name, _, value = field.partition(":")
            name, value = name.lower(), value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return Record(headers, stream)
