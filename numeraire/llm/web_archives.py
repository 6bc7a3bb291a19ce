"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes under
``indexes/``. Reading has two steps: :func:`read_index` loads the indexes into a DataFrame of byte ranges,
and :func:`read_records` fetches the ranges that remain after filtering. Packages are never extracted.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.frames import with_column_once
from numeraire.llm import warc_records, zip_directory
from numeraire.llm.bloom import BloomFilter
from numeraire.llm.corpus import sha256_bytes, sanitize_text
from numeraire.llm.files import (
    create_file,
    open_file,
    require_empty_folder,
    task_file_name,
)
from numeraire.llm.tasks import Columns, map_batches, slice_batches
from numeraire.llm.warc_records import Capture
from numeraire.llm.zip_directory import CorruptArchiveError
from numeraire.locations import Location, materialize, get_shared_scratch_dir

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

INDEX_SCHEMA = "package string, member string, url string, mime string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_record string, payload_digest string, payload binary"
)

MAX_BROADCAST_BYTES = 64 * 2**20
# Reads of records that start in the same block of this size within a package are coalesced into one request.
RANGE_BYTES = 2**20
INDEX_ROWS_PER_BATCH = 10_000


def write_packages(pages: DataFrame, output_dir: str, date: str = UNKNOWN_DATE) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory, one package per task.

    Payloads are deduplicated: the page with the highest id, then URL (nulls lowest), gets the response record
    and the others get revisit records. Null HTML is treated as empty, a missing URL becomes ``about:blank``,
    and whitespace and control characters in URLs are percent-encoded. Duplicate rows produce duplicate
    records. Other columns are ignored.
    """
    spark = pages.sparkSession
    target = Location(spark, output_dir)
    require_empty_folder(target)
    target_uri = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            package = f"{target_uri}/{task_file_name('wacz')}"
            with create_file(package) as stream:
                _write_package(stream, chain([first_row], rows), date)
            yield [[package]]

    df = pages.select(
        F.struct(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
        ).alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    with get_shared_scratch_dir(spark).temporary_child("archiving") as scratch_dir:
        df = _with_original_pages(
            with_column_once(df, "content", sha256_bytes("payload")), scratch_dir
        ).drop("content")
        map_batches(df, write_partition, "package string").write.format("noop").mode(
            "append"
        ).save()
    (target / "_SUCCESS").write_text("")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record in the ``*.wacz`` files at ``path``, with its byte range in the package.

    A corrupt package fails the job with an error that includes its path.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for package in batch["path"].to_pylist()
            for row in _read_index_rows(package)
        )
        while chunk := list(islice(rows, INDEX_ROWS_PER_BATCH)):
            yield list(zip(*chunk))

    packages = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(path)
    )
    return map_batches(
        packages.select(F.col("_metadata.file_path").alias("path")),
        read_entries,
        INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from :func:`read_index`. Revisit records have a null ``payload``.

    The byte ranges of a large package are distributed across many tasks.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for package, package_rows in groupby(rows, lambda row: row[0]):
            with _open_package(package) as file:
                for _, range_rows in groupby(
                    package_rows, lambda row: row[1] // RANGE_BYTES
                ):
                    yield list(zip(*_read_range(file, [row[1:] for row in range_rows])))

    ranges = index.select("package", "offset", "length")
    # Set the partition count explicitly, or AQE would coalesce these narrow rows into a single task.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = ranges.repartition(
        num_partitions, "package", F.expr(f"offset DIV {RANGE_BYTES}")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("package", "offset"),
        fetch_records,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes`` and add ``refers_to``, the page id of a revisit's original response.

    A revisit gets that response's payload size. Both columns are null if the response is not in ``records``.
    """
    metadata = records.withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    )
    metadata = materialize(metadata.drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = materialize(
        metadata.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    resolved_revisits = (
        metadata.where(is_revisit)
        .drop("payload_bytes")
        .join(responses, "refers_to_record", "left")
    )
    return metadata.where(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _with_original_pages(df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Add an ``original`` column with the canonical page for each duplicated payload.

    A small lookup table is broadcast to avoid shuffling payloads. Otherwise, a Bloom filter limits the
    shuffle to candidate duplicates.
    """
    groups = df.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    originals = materialize(groups.where(F.col("pages") > 1).drop("pages"), scratch_dir)
    [estimated_bytes] = originals.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(originals), "content", "left")
    unique_df, candidates_df = BloomFilter.of_keys(originals, "content").split(
        df, df["content"]
    )
    return unique_df.unionByName(
        candidates_df.join(originals, "content", "left"), allowMissingColumns=True
    )


def _write_package(stream: pa.NativeFile, rows: Iterable[dict], date: str) -> None:
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(
            zipfile.ZipInfo(ARCHIVE_MEMBER), "w", force_zip64=True
        ) as archive:
            for row in rows:
                page, digest = Capture(**row["page"]), warc_records.sha1_base32(
                    row["payload"]
                )
                original = (
                    None
                    if row["original"] in (None, row["page"])
                    else Capture(**row["original"])
                )
                record = warc_records.build_record(
                    page, row["payload"], digest, date, original
                )
                metadata = {
                    "mime": "warc/revisit" if original else "text/html",
                    "status": 200,
                    "digest": f"sha1:{digest}",
                }
                location = {
                    "filename": posixpath.basename(ARCHIVE_MEMBER),
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    warc_records.format_index_line(
                        page.target_uri(), date, **metadata, **location
                    )
                )
                checksum.update(record)
                size += archive.write(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(zipfile.ZipInfo(INDEX_MEMBER), index)
        members = [
            (ARCHIVE_MEMBER, checksum, size),
            (INDEX_MEMBER, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": length,
            }
            for path, hasher, length in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))


def _read_index_rows(package: str) -> Iterator[tuple]:
    with _open_package(package) as file:
        members = zip_directory.read_directory(file)
        data_offsets = {
            name: zip_directory.data_offset(file, member)
            for name, member in members.items()
            if name.startswith("archive/") and member.method == zip_directory.STORED
        }
        index_names = [
            name
            for name in members
            if name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if not index_names:
            raise CorruptArchiveError("There is no index")
        for name in index_names:
            chunks = zip_directory.iter_member_chunks(file, members[name])
            for entry in warc_records.parse_index(
                warc_records.gunzip(chunks) if name.endswith(".gz") else chunks
            ):
                member, offset, length = (
                    f"archive/{entry['filename']}",
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if (
                    member not in data_offsets
                    or not 0 <= offset < offset + length <= members[member].stored_size
                ):
                    raise CorruptArchiveError(
                        f"No stored member {member} has the bytes from {offset} that its index names"
                    )
                yield package, member, entry.get("url"), entry.get(
                    "mime"
                ), data_offsets[member] + offset, length


def _read_range(
    file: pa.NativeFile, extents: list[tuple[int, int]]
) -> list[warc_records.Record]:
    start = extents[0][0]
    data = file.read_at(max(map(sum, extents)) - start, start)
    return [
        warc_records.parse_record(data[offset - start : offset - start + length])
        for offset, length in extents
    ]


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(package) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise CorruptArchiveError(f"{package}: {error}") from error
