"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FIRST_READ_BYTES = 4 << 10

# Magic bytes that mark the start of a record. They can also occur inside a payload.
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")

# Matches the version line and all complete field lines after it, including continuation lines.
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[\w.-]+:|[ \t])[^\r\n]*+\r\n)*+)")
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.I | re.M)
_LINE_FOLD = re.compile(r"\r\n[ \t]+")

Reader = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A well-formed record: its raw header fields, a lazy block reader and its end offset."""

    header: bytes
    block: Callable[[], bytes]
    end: int

    def fields(self) -> dict[str, str]:
        """Return the header fields by lowercase name, keeping the last value of a repeated field."""
        lines = _LINE_FOLD.sub(" ", self.header.decode(errors="replace")).split("\r\n")[
            :-1
        ]
        pairs = (line.partition(":") for line in lines)
        return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    lines = (f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


class FileRange:
    """Reader for the records that start in a byte range of a file. They may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._buffer = self._read_file(start, stop - start + _FIRST_READ_BYTES)
        self._compressed = bool(_GZIP_MAGIC.match(self._read_file(0, 3)))

    def candidates(self) -> Iterator[tuple[int, Record]]:
        """Yield each candidate (offset, record), including false positives inside payloads."""
        for magic in (_GZIP_MAGIC if self._compressed else _PLAIN_MAGIC).finditer(
            self._buffer
        ):
            offset = self._start + magic.start()
            if offset < self._stop and (record := self.record_at(offset)):
                yield offset, record

    def record_at(self, offset: int) -> Record | None:
        def read(position: int, size: int) -> bytes:
            buffer_offset = offset + position - self._start
            if buffer_offset + size <= len(self._buffer):
                return self._buffer[buffer_offset : buffer_offset + size]
            return self._read_file(offset + position, size)

        record = _parse_gzip_member(read) if self._compressed else _parse(read)
        return record and record._replace(end=offset + record.end)

    def _read_file(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        return self._file.read_at(size, offset) if size > 0 else b""


def _parse(read: Reader) -> Record | None:
    """Parse the record at the start of the input, or return None if there is no valid record."""
    size = _FIRST_READ_BYTES
    while header := _HEADER.match(buffer := read(0, size)):
        is_truncated = len(buffer) == size and buffer.find(b"\n", header.end()) < 0
        if not is_truncated:
            break
        size *= 4
    if not header or not buffer.startswith(b"\r\n", header.end()):
        return None
    if not (length_match := _CONTENT_LENGTH.search(header[1])):
        return None
    start = header.end() + 2
    length = int(length_match[1])
    if read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return Record(
        header[1], lambda: read(start, length), start + length + len(_BLANK_LINE)
    )


def _parse_gzip_member(read: Reader) -> Record | None:
    """Parse the leading gzip member, or return None unless it contains exactly one record."""
    decompressor, decompressed, bytes_read = (
        zlib.decompressobj(_GZIP_WBITS),
        bytearray(),
        0,
    )

    def read_decompressed(position: int, size: int) -> bytes:
        nonlocal bytes_read
        while len(decompressed) < position + size and not decompressor.eof:
            if not (chunk := read(bytes_read, max(_FIRST_READ_BYTES, bytes_read // 4))):
                break
            bytes_read += len(chunk)
            decompressed.extend(decompressor.decompress(chunk))
        return bytes(decompressed[position : position + size])

    try:
        record = _parse(read_decompressed)
        if not record or read_decompressed(record.end, 1) or not decompressor.eof:
            return None
    except zlib.error:
        return None
    return record._replace(end=bytes_read - len(decompressor.unused_data))
