"""Build and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

from numeraire.llm.zip_directory import CorruptArchiveError

# Constants defined by the WARC and HTTP standards.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


class Capture(NamedTuple):
    """The fields that identify a page's WARC record."""

    page_id: int | None
    url: str | None

    def target_uri(self) -> str:
        return (
            _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), self.url)
            if self.url
            else "about:blank"
        )

    def record_id(self, payload_digest: str, date: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([*self, payload_digest, date])).urn}>"


class Record(NamedTuple):
    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_record: str | None
    payload_digest: str | None
    payload: bytes | None


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    capture: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a gzip member containing a response record, or a revisit record if ``original`` holds the payload."""
    block = HTTP_HEAD % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target_uri(),
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, compresslevel=3, mtime=0
    )


def parse_record(raw_record: bytes) -> Record:
    """Parse a plain or gzipped record. The payload is not decoded, and must match any declared base32 SHA-1."""
    data = (
        b"".join(gunzip([raw_record]))
        if raw_record.startswith(GZIP_MAGIC)
        else raw_record
    )
    header, _, body = data.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t<>")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("There is no whole WARC record here")

    payload = body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    declared_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    is_revisit = fields.get("warc-type") == "revisit"
    digest = declared_digest if is_revisit else sha1_base32(payload)
    if (
        len(declared_digest) == len(digest)
        and declared_digest.upper() != digest.upper()
    ):
        raise CorruptArchiveError("The payload does not match its digest")
    page_id = fields.get("warc-page-id", "")
    return Record(
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        digest or None,
        None if is_revisit else payload,
    )


def format_index_line(url: str, date: str, **fields: str | int) -> str:
    """Format a CDXJ line. The key reverses the host labels (SURT order), so sorting groups pages by domain."""
    parts = _HOST_AND_PATH.match(url.lower())
    key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}" if parts else url
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': url, **fields})}\n"


def parse_index(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the parsed JSON block of each CDXJ entry."""
    for line in _iter_lines(chunks):
        if line.strip() and not line.startswith(b"!"):
            yield json.loads(line.split(b" ", 2)[-1])


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a series of gzip members."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(GZIP_WINDOW) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("A gzip member is cut off")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line
