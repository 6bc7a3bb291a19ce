"""Locate the members of a ZIP or ZIP64 archive by reading only the byte ranges that hold their metadata."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and layouts of the ZIP records; unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the ZIP format or does not match its own central directory."""


class Member(NamedTuple):
    name: str
    method: int
    crc32: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return the members keyed by name."""
    directory = file.read_at(*_locate_central_directory(file))
    members, position = {}, 0
    while position < len(directory):
        flags, method, crc32, stored_size, size, *lengths, offset = _unpack(
            _CENTRAL_HEADER, directory, position
        )
        name_start = position + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        zip64 = _parse_zip64_extra(directory[extra_start : extra_start + lengths[1]])
        _, stored_size, offset = (
            next(zip64, n) if n == _ZIP64_SENTINEL else n
            for n in (size, stored_size, offset)
        )
        members[name] = Member(name, method, crc32, stored_size, offset)
        position = name_start + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data. Its local header and directory entry may differ in length."""
    header = file.read_at(_LOCAL_HEADER[1].size, member.header_offset)
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    crc32 = 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = file.read_at(
            min(_CHUNK_BYTES, member.stored_size - bytes_read), start + bytes_read
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"{member.name} does not match its checksum")


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the size and offset of the central directory."""
    (signature, layout), (locator_signature, locator) = _EOCD, _ZIP64_EOCD_LOCATOR
    tail_size = min(file.size(), locator.size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real EOCD record's comment ends at EOF.
    position = max(0, len(tail) - layout.size + len(signature))
    while (position := tail.rfind(signature, 0, position)) >= 0:
        *size_and_offset, comment_size = _unpack(_EOCD, tail, position)
        if position + layout.size + comment_size != len(tail):
            continue
        if position >= locator.size and tail.startswith(
            locator_signature, position - locator.size
        ):
            [zip64_eocd_offset] = _unpack(
                _ZIP64_EOCD_LOCATOR, tail, position - locator.size
            )
            return _unpack(
                _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
            )
        return size_and_offset
    raise CorruptArchiveError("There is no ZIP directory; the file may be cut off")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values of the header fields that overflowed 32 bits."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> list[int]:
    signature, layout = record_format
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise CorruptArchiveError(
            f"A ZIP record {signature!r} is not where it should be"
        )
    return list(layout.unpack_from(data, position)[1:])
