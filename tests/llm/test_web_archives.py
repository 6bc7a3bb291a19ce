"""Tests for web archives. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from numeraire.frames import literal_rows
from numeraire.llm import web_archives
from numeraire.llm.warc_records import (
    Capture,
    build_record,
    format_index_line,
    parse_record,
    sha1_base32,
)
from numeraire.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from numeraire.llm.zip_directory import (
    CorruptArchiveError,
    data_offset,
    iter_member_chunks,
    read_directory,
)
from tests.llm.samples import LONG_TEXT, count_row_occurrences, add_clashing_columns

DATE = "2026-09-01T00:00:00Z"
MEMBERS = {"first": b"1" * 300, "zwëite": b"", "third": b"PK\x05\x06" * 50}


def make_zip_archive(
    members: dict[str, bytes], deflated: str = "", comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in members.items():
            zip_file.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_pages(spark, rows):
    return add_clashing_columns(
        literal_rows(spark, rows, "page_id bigint, url string, html string")
    )


def make_warc_response(page_id: int, payload: bytes) -> bytes:
    return build_record(
        Capture(page_id, f"http://example.org/{page_id}"),
        payload,
        sha1_base32(payload),
        DATE,
        None,
    )


@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + b"x" * 30])
@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_central_directories(
    monkeypatch, zip64, comment
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    content = make_zip_archive(MEMBERS, "third", comment)
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    members = read_directory(file)
    assert {
        name: b"".join(iter_member_chunks(file, member))
        for name, member in members.items()
    } == MEMBERS
    assert data_offset(file, members["first"]) == content.index(MEMBERS["first"])


def test_locates_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(2**32 + 5)
        with zipfile.ZipFile(stream, "w") as zip_file:
            zip_file.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        offset = data_offset(file, read_directory(file)["far"])
        assert offset > 2**32
        assert file.read_at(4, offset) == b"away"


@pytest.mark.parametrize(
    "content",
    [b"", make_zip_archive(MEMBERS)[:-3], make_zip_archive(MEMBERS)[9:]],
    ids=["empty", "end", "start"],
)
def test_rejects_truncated_zip_archive(content):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(content))


def test_rejects_modified_or_truncated_record():
    record = make_warc_response(1, b"payload")
    assert parse_record(record).payload == b"payload"
    for corrupt_record in (
        record[:-9],
        gzip.decompress(record)[:-9],
        gzip.decompress(record).replace(b"payload", b"changed"),
    ):
        with pytest.raises(CorruptArchiveError):
            parse_record(corrupt_record)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, "http://example.org/a b\r\nWARC-Type: x", warc_like_html),
        (3, None, warc_like_html),
        (3, None, warc_like_html),
        (None, "", warc_like_html),
        (4, "http://example.org/4", None),
        (5, "http://example.org/4", ""),
        (-6, "http://example.org/é", LONG_TEXT),
    ]
    output_dir = tmp_path / "with space"
    write_packages(make_pages(spark, rows).repartition(3), str(output_dir), DATE)
    index_df = read_index(spark, str(output_dir))
    actual = count_row_occurrences(
        resolve_revisits(read_records(index_df)),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    )
    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    revisit_targets = {1: 3, None: 3, 4: 5}
    assert actual == Counter(
        (page_id, len(data), sha1_base32(data), revisit_targets.get(page_id))
        for page_id, data in payloads
    )
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

    [record] = read_records(
        index_df.where(F.col("url") == "http://example.org/é")
    ).collect()
    assert (record.record_type, record.date, record.payload) == (
        "response",
        DATE,
        LONG_TEXT.encode(),
    )

    warc_bytes = b""
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
    assert warc_bytes.count(b"\r\nWARC-Type: revisit\r\n") == 3
    assert b"http://example.org/a%20b%0D%0AWARC-Type:%20x" in warc_bytes


def test_reads_third_party_wacz_with_multiple_warcs_and_compressed_indexes(
    spark, tmp_path
):
    plain_record = gzip.decompress(make_warc_response(1, b"one"))
    gzipped_record = make_warc_response(2, b"two")
    first_entry = format_index_line(
        "http://example.org/1",
        DATE,
        filename="a.warc",
        offset="4",
        length=str(len(plain_record)),
    )
    second_entry = format_index_line(
        "http://example.org/2",
        DATE,
        filename="b.warc.gz",
        offset=0,
        length=len(gzipped_record),
    ).encode()
    members = {
        "indexes/a.cdx": f"!meta 0 {{}}\n{first_entry}".encode(),
        "indexes/b.cdx.gz": gzip.compress(second_entry[:20])
        + gzip.compress(second_entry[20:]),
        "archive/a.warc": b"skip" + plain_record,
        "archive/b.warc.gz": gzipped_record,
    }
    (tmp_path / "crawl.wacz").write_bytes(
        make_zip_archive(members, deflated="indexes/a.cdx")
    )
    assert count_row_occurrences(
        read_records(read_index(spark, str(tmp_path))), "page_id", "payload"
    ) == {(1, b"one"): 1, (2, b"two"): 1}

    (tmp_path / "squeezed.wacz").write_bytes(
        make_zip_archive(members, deflated="archive/a.warc")
    )
    with pytest.raises(PythonException, match="squeezed.wacz: No stored member"):
        read_index(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_packages(make_pages(spark, []), str(tmp_path / "none"))
    assert not resolve_revisits(
        read_records(read_index(spark, str(tmp_path / "none")))
    ).collect()


def test_deduplicates_payloads_above_broadcast_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "MAX_BROADCAST_BYTES", 0)
    write_packages(
        make_pages(spark, [(n, None, f"<p>{n % 20}") for n in range(30)]), str(tmp_path)
    )
    records_df = resolve_revisits(read_records(read_index(spark, str(tmp_path))))
    expected = [
        (n, "revisit", n + 20) if n < 10 else (n, "response", None) for n in range(30)
    ]
    assert count_row_occurrences(
        records_df, "page_id", "record_type", "refers_to"
    ) == Counter(expected)
