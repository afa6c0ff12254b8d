"""Encode and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

# A record's headers, keyed by lowercase name, and a lazy reader for its content block. The reader
# may be called once, before advancing to the next record; otherwise the block is skipped.
Record = tuple[dict[str, str], Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"

# A gzip header whose extra field "sl" holds the member's compressed and uncompressed sizes.
# Crawlers write these skip lengths so that readers can skip a record without decompressing it.
_MEMBER_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SKIP_LENGTHS_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + struct.calcsize(
    _SKIP_LENGTHS_FORMAT
)
_HEADER_CHUNK_BYTES = 512


class WarcError(ValueError):
    """Raised when WARC data is malformed or truncated."""


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, omitting null headers and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise WarcError("a header value holds a line break")
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    uncompressed = BLANK_LINE.join([raw_headers, block, b""])
    trailer = struct.pack(
        _SKIP_LENGTHS_FORMAT, zlib.crc32(uncompressed), len(uncompressed)
    )
    body = zlib.compress(uncompressed, compression_level, wbits=-15) + trailer
    sizes = struct.pack(
        _SKIP_LENGTHS_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(uncompressed)
    )
    return _MEMBER_HEADER_PREFIX + sizes + body


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, parsing only headers until a block is requested."""
    while _has_skip_lengths(prefix := stream.read(_MEMBER_HEADER_BYTES)):
        member_size, _ = struct.unpack_from(
            _SKIP_LENGTHS_FORMAT, prefix, len(_MEMBER_HEADER_PREFIX)
        )
        yield _open_member(prefix + _read_exactly(stream, member_size - len(prefix)))
    stream.seek(-len(prefix), io.SEEK_CUR)
    is_gzipped = prefix[:2] == _MEMBER_HEADER_PREFIX[:2]
    yield from _read_sequentially(
        gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
    )


def _has_skip_lengths(header: bytes) -> bool:
    is_complete = len(header) == _MEMBER_HEADER_BYTES
    return (
        is_complete
        and header[:4] == _MEMBER_HEADER_PREFIX[:4]
        and header[10:16] == _MEMBER_HEADER_PREFIX[10:]
    )


def _open_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = decompressor.decompress(member, _HEADER_CHUNK_BYTES)
    while BLANK_LINE not in buffer and decompressor.unconsumed_tail:
        buffer += decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    raw_headers, _, block_prefix = buffer.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers.split(b"\r\n"))

    def read_block() -> bytes:
        stream = io.BytesIO(
            block_prefix + decompressor.decompress(decompressor.unconsumed_tail)
        )
        return _read_exactly(stream, int(headers["content-length"]))

    return headers, read_block


def _read_sequentially(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        lines = []
        while line.strip():
            lines.append(line)
            line = stream.readline()
        if lines:
            headers = _parse_headers(lines)
            length = int(headers["content-length"])
            block_end = stream.tell() + length
            yield headers, partial(_read_exactly, stream, length)
            stream.seek(block_end)
            _read_exactly(stream, 1)


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated headers with commas."""
    headers, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines[1:]):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not lines[0].startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise WarcError(
            f"no WARC record starts with {lines[0][:40]!r}, or it has no length"
        )
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise WarcError("a record is cut off")
    return content
