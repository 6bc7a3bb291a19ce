"""Bulk reader for a directory of many small Parquet tables.

Each table's files are stored in a directory named after it. Characters that are invalid in directory names
are percent-encoded, and names that exceed the length limit continue in a subdirectory.

Spark's built-in reader collects the full file listing on the driver for every read, and takes far longer to open
a small file than to scan it. Here the listing is a DataFrame, and each task opens its assigned files with Arrow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from numeraire.errors import MissingColumnsError
from numeraire.locations import Location, materialize

BYTES_PER_TASK = 64 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
BYTES_PER_OPENING = 32 * 2**10
FILES_PER_BATCH = 1_000
ROWS_PER_BATCH = 50_000

# File names that Spark's readers ignore: markers, checksums, summaries and incomplete copies.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class DiscoveredTables:
    """Tables under a directory. ``files`` lists each file with its ``source_table`` and lowercase ``columns``."""

    def __init__(self, root: Location):
        self._uri = re.sub("^s3[an]:", "s3:", root.qualified())
        table_name = F.url_decode(F.replace("folders", F.lit("+"), F.lit("%2B")))
        self.files = materialize(
            _list_files(root.spark, self._uri)
            .withColumn("source_table", table_name)
            .drop("folders")
        )

    def read(self, table_filter: Column, column_types: dict[str, str]) -> DataFrame:
        """Read the tables matching ``table_filter``, adding ``source_table`` and ``load_order`` columns.

        Columns are matched by name. Raises ``MissingColumnsError`` if a selected file lacks one.
        The result is materialized, so files are read only once. Large files are split across tasks by row group.
        """
        self._require_columns(table_filter, list(column_types))
        splits = (
            self.files.where(table_filter)
            .withColumn("shares", F.ceil(F.col("size") / BYTES_PER_TASK))
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        )
        num_splits, total_bytes = splits.agg(
            F.count("*"), F.zeroifnull(F.sum(F.col("size") / F.col("shares")))
        ).first()
        num_cores = splits.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(num_splits, num_cores),
            math.ceil((total_bytes + num_splits * BYTES_PER_OPENING) / BYTES_PER_TASK),
        )
        df = materialize(
            _read_file_splits(
                splits.drop("columns", "size").repartition(num_tasks),
                self._uri,
                column_types,
            )
        )
        load_order = F.struct("file.modified_at", "file.path", "row_group", "row_index")
        return df.select(
            "values.*", "file.source_table", load_order.alias("load_order")
        )

    def _require_columns(
        self, table_filter: Column, required_columns: Sequence[str]
    ) -> None:
        missing = F.filter(
            F.lit(required_columns),
            lambda name: ~F.array_contains("columns", F.lower(name)),
        ).alias("missing")
        invalid_files = (
            self.files.where(table_filter)
            .select("source_table", missing)
            .where(F.size("missing") > 0)
        )
        if first_invalid := invalid_files.orderBy("source_table").first():
            raise MissingColumnsError(
                f"{first_invalid.source_table} lacks the columns {', '.join(first_invalid.missing)}"
            )


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the top-level entries in one task, then traverse them and read the Parquet footers in parallel."""
    schema = StructType.fromDDL(
        "folders string, path string, size bigint, modified_at bigint, columns array<string>"
    )
    arrow_schema = to_arrow_schema(schema)

    def list_children(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
        return [
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if not _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name)
        ]

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = pa.array(
            (entry.path for entry in list_children(*fs.FileSystem.from_uri(uri))),
            pa.string(),
        )
        yield from pa.table({"path": paths}).to_batches(FILES_PER_BATCH)

    def read_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def walk(entries: Sequence[fs.FileInfo]) -> Iterator[tuple]:
            for entry in entries:
                if not entry.is_file:
                    yield from walk(list_children(filesystem, entry.path))
                elif entry.size:
                    with filesystem.open_input_file(entry.path) as file:
                        columns = [
                            name.lower()
                            for name in pq.ParquetFile(file).schema_arrow.names
                        ]
                    encoded_table_name = "".join(
                        entry.path.removeprefix(root).split("/")[:-1]
                    )
                    yield encoded_table_name, entry.path, entry.size, entry.mtime_ns // 10**6, columns

        files = (
            file
            for batch in batches
            for file in walk(filesystem.get_file_info(batch["path"].to_pylist()))
        )
        while file_batch := list(islice(files, FILES_PER_BATCH)):
            yield pa.record_batch(list(zip(*file_batch)), schema=arrow_schema)

    entries = spark.range(1, numPartitions=1).mapInArrow(list_top_level, "path string")
    return entries.repartition(2 * spark.sparkContext.defaultParallelism).mapInArrow(
        read_file_metadata, schema
    )


def _read_file_splits(
    splits: DataFrame, uri: str, column_types: dict[str, str]
) -> DataFrame:
    """Read file splits, returning each row's ``values`` with its source ``file``, row group and row index."""
    values_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in column_types.items())
    )
    arrow_values_schema = to_arrow_schema(values_schema)
    lower_names = [name.lower() for name in column_types]
    split_specs = splits.select(
        F.struct("source_table", "modified_at", "path").alias("file"),
        "path",
        "share",
        "shares",
    )
    schema = (
        StructType([split_specs.schema["file"]])
        .add("values", values_schema)
        .add("row_group", "long")
        .add("row_index", "long")
    )

    def read_split(
        filesystem: fs.FileSystem, path: str, share: int, shares: int
    ) -> Iterator[tuple]:
        with filesystem.open_input_file(path) as source:
            parquet_file = pq.ParquetFile(source)
            selected_columns = [
                name
                for name in parquet_file.schema_arrow.names
                if name.lower() in lower_names
            ]
            for row_group in range(share, parquet_file.num_row_groups, shares):
                offset = 0
                for batch in parquet_file.iter_batches(
                    ROWS_PER_BATCH, [row_group], selected_columns, use_threads=False
                ):
                    batch = batch.rename_columns(
                        [name.lower() for name in batch.schema.names]
                    ).select(lower_names)
                    values = pa.record_batch(
                        batch.columns, schema=arrow_values_schema
                    ).to_struct_array()
                    yield values, row_group, np.arange(
                        offset, offset + len(batch), dtype=np.int64
                    )
                    offset += len(batch)

    def combine_chunks(files: pa.Array, chunks: Sequence[tuple]) -> pa.RecordBatch:
        file_indexes, values, row_groups, row_indexes = zip(*chunks)
        lengths = list(map(len, values))
        file_column = files.take(np.repeat(file_indexes, lengths))
        row_group_column = np.repeat(np.int64(row_groups), lengths)
        return pa.record_batch(
            [
                file_column,
                pa.concat_arrays(values),
                row_group_column,
                np.concatenate(row_indexes),
            ],
            schema.names,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            buffer, row_count = [], 0
            for file_index, split in enumerate(batch.drop_columns("file").to_pylist()):
                for values, *row_positions in read_split(filesystem, **split):
                    buffer.append((file_index, values, *row_positions))
                    if (row_count := row_count + len(values)) >= ROWS_PER_BATCH or len(
                        buffer
                    ) == FILES_PER_BATCH:
                        yield combine_chunks(batch["file"], buffer)
                        buffer, row_count = [], 0
            if buffer:
                yield combine_chunks(batch["file"], buffer)

    return split_specs.mapInArrow(read_partition, schema)
