"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"

# A gzip header (RFC 1952) with a four-byte extra field, "ML", that stores the total member length. Other readers
# ignore the field. This reader uses it to skip to the next record without decompressing the rest of the current one.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x08\x00ML\x04\x00"
_GZIP_MAGIC = _SIZED_MEMBER_PREFIX[:2]
_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 4

_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}

# Header fields keyed by lowercase name, and a lazy block decoder that is valid only until the next record is read.
Record = tuple[dict[str, str], Callable[[], bytes]]


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, percent-encoding control characters in header fields."""
    lines = [
        f"{name}: {value}".translate(_ESCAPED_CONTROLS)
        for name, value in fields.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    body_and_trailer = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack("<I", _HEADER_BYTES + len(body_and_trailer))
        + body_and_trailer
    )


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    version, *lines = unfolded.split("\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines if line)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("a record lacks its version line or its length")
    return fields


def _require_complete_block(block: bytes, length: int) -> bytes:
    if len(block) < length:
        raise ValueError("a record is cut short")
    return block[:length]


def _parse_sized_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = decompressor.decompress(member, 512)
    while BLANK_LINE not in buffer:
        chunk = decompressor.decompress(
            decompressor.unconsumed_tail, max(512, len(buffer))
        )
        if not chunk:
            raise ValueError("a record's header does not end")
        buffer += chunk
    header, _, block_prefix = buffer.partition(BLANK_LINE)
    fields = _parse_header(header)
    return fields, lambda: _require_complete_block(
        block_prefix + decompressor.decompress(decompressor.unconsumed_tail),
        int(fields["content-length"]),
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    return _require_complete_block(stream.read(length), length)


def _stream_records(stream: BinaryIO) -> Iterator[Record]:
    header = b""
    while line := stream.readline():
        if line.strip(b"\r\n"):
            header += line
        elif header:
            fields, header = _parse_header(header), b""
            length = int(fields["content-length"])
            block_end = stream.tell() + length
            yield fields, partial(_read_block, stream, length)
            stream.seek(block_end)
    if header:
        raise ValueError("a record's header does not end")


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file, parsing headers eagerly and decoding blocks only on demand.

    Gzip members without a length field, such as those written by other tools, must be decompressed to find where they
    end, but their blocks are not processed further unless requested.
    """
    while (header := file.read(_HEADER_BYTES)).startswith(_SIZED_MEMBER_PREFIX):
        length = int.from_bytes(
            _require_complete_block(header, _HEADER_BYTES)[-4:], "little"
        )
        yield _parse_sized_member(header + _read_block(file, length - _HEADER_BYTES))
    file.seek(file.tell() - len(header))
    yield from _stream_records(
        gzip.GzipFile(fileobj=file) if header.startswith(_GZIP_MAGIC) else file
    )
