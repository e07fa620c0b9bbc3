"""Encode and parse WARC records (ISO 28500), uncompressed or gzip-compressed."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from types import SimpleNamespace
from typing import BinaryIO

Headers = dict[str, str]

# A gzip header with the extra field "sl" (skip lengths), where crawlers store a member's
# compressed and uncompressed sizes so that readers can skip it.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_MEMBER_MAGIC = (b"\x1f\x8b\x08\x04", b"\x0c\x00sl\x08\x00")

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Deflate writes incompressible data verbatim, in stored blocks of at most this size.
_STORED_BLOCK_BYTES = 2**16

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_SEARCH_BYTES = 2**18
_PEEK_BYTES = 512


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 3) -> bytes:
    """Encode a record as a standalone gzip member. Line breaks in headers are percent-encoded."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    fields = [
        field for field in fields if not field.lower().startswith("content-length:")
    ]
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    return (
        struct.pack(_MEMBER_HEADER_FORMAT, *_MEMBER_MAGIC, size, len(record))
        + compressed
        + trailer
    )


def read_records(
    file: BinaryIO,
    predicate: Callable[[Headers], bool],
    with_blocks: bool,
    start: int = 0,
    end: int | None = None,
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield ``(headers, block)`` for each record in a seekable file that matches `predicate`.

    Headers are parsed first, and their names are lowercased. Unneeded blocks are skipped in
    uncompressed files and in gzip members that declare their size. In other gzip files they must
    be decompressed, but are not kept in memory.

    A gzip file can be read in byte ranges. Both bounds advance to the next member that starts a
    record, so ranges that cover the file yield each record exactly once, wherever they are split.
    """
    file_size = file.seek(0, io.SEEK_END)
    end = file_size if end is None else end
    start = start and _next_boundary(file, start, end, file_size)
    if start < end:
        end = _next_boundary(file, end, file_size, file_size)
    while start < end and (size := _read_declared_size(file, start)):
        if start + size > end:
            raise EOFError("The archive ends inside a record")
        headers = _peek_headers(file, size)
        if predicate(headers) and with_blocks:
            file.seek(start)
            record = zlib.decompress(file.read(size), _GZIP_WBITS)
            yield from _read_stream(io.BytesIO(record), predicate, with_blocks)
        elif predicate(headers):
            yield headers, None
        start += size
    if start < end:
        yield from _read_stream(
            _open_decompressed(file, start, end), predicate, with_blocks
        )


def extract_payload(headers: Headers, block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the whole block for a non-HTTP record."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    message = io.BytesIO(block)
    while message.readline().strip():
        pass
    return message.read()


def _next_boundary(file: BinaryIO, start: int, end: int, file_size: int) -> int:
    """Return the first offset at or after `start` where a gzip member starts a record, or `end`.

    A payload may itself be an archive whose members appear verbatim in the file. A candidate is
    therefore accepted only if valid members continue past the maximum size of a deflate stored
    block, or to EOF.
    """
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        chunk = file.read(min(_SEARCH_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            cursor = candidate = offset + match.start()
            while cursor is not None and cursor < min(
                file_size, candidate + _STORED_BLOCK_BYTES
            ):
                cursor = _member_end(file, cursor)
            if cursor is not None:
                return candidate
    return end


def _member_end(file: BinaryIO, start: int) -> int | None:
    """Return the end offset of the gzip member at `start` if it is valid and starts a record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    file.seek(start)
    try:
        while not decompressor.eof and (compressed := file.read(_PEEK_BYTES)):
            prefix = (prefix + decompressor.decompress(compressed))[: len(b"WARC/")]
    except zlib.error:
        return None
    return (
        file.tell() - len(decompressor.unused_data)
        if decompressor.eof and prefix == b"WARC/"
        else None
    )


def _open_decompressed(file: BinaryIO, start: int, end: int) -> BinaryIO:
    """Return a decompressed stream over a gzip range, or an uncompressed file at offset `start`."""
    file.seek(start)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(start)
    range_reader = SimpleNamespace(
        read=lambda size: file.read(min(size, end - file.tell()))
    )
    return gzip.GzipFile(fileobj=range_reader) if is_gzip else file


def _read_declared_size(file: BinaryIO, start: int) -> int | None:
    file.seek(start)
    header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
    *magic, size, _ = struct.unpack(_MEMBER_HEADER_FORMAT, header)
    return size if tuple(magic) == _MEMBER_MAGIC else None


def _peek_headers(file: BinaryIO, size: int) -> Headers:
    """Decompress just enough of a gzip member to parse its WARC headers."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    prefix = b""
    for _ in range(0, size, _PEEK_BYTES):
        prefix += decompressor.decompress(file.read(_PEEK_BYTES))
        if _RECORD_TERMINATOR in prefix:
            return _read_headers(io.BytesIO(prefix))
    raise ValueError("A record's headers do not end")


def _read_stream(
    stream: BinaryIO, predicate: Callable[[Headers], bool], with_blocks: bool
) -> Iterator[tuple[Headers, bytes | None]]:
    while headers := _read_headers(stream):
        length = int(headers["content-length"])
        is_match = predicate(headers)
        block = None
        if is_match and with_blocks:
            block = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        if stream.read(1) not in (b"\r", b"\n"):
            raise EOFError("A record is cut off or has a wrong length")
        if is_match:
            yield headers, block


def _read_line(stream: BinaryIO) -> str:
    line = stream.readline(_MAX_LINE_BYTES + 1)
    if len(line) > _MAX_LINE_BYTES:
        raise ValueError(f"A header line is longer than {_MAX_LINE_BYTES} bytes")
    return line.decode(errors="replace")


def _read_headers(stream: BinaryIO) -> Headers:
    """Parse the next record's headers (empty at EOF). Duplicate headers keep the last value."""
    lines = iter(lambda: _read_line(stream), "")
    version = next((line for line in lines if line.strip()), None)
    headers = {}
    name = None
    if version is None:
        return headers
    for line in lines if version.startswith("WARC/") else ():
        if not line.strip():
            break
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"Not a WARC record: {version[:40]!r}")
    return headers
