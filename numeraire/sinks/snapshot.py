"""Write-once Parquet snapshots and their storage layouts."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from numeraire.errors import TableNotWrittenError
from numeraire.frames import union_all
from numeraire.locations import Location

BUCKET = "bucket"
BYTES_PER_BUCKET = 256 * 2**20
MIN_BUCKETS = 8

# A page is the smallest unit that a Parquet reader can read or skip.
ROWS_PER_SORTED_PAGE = 100


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by ``column`` into ``count`` bucket directories.

    A point lookup reads a single directory of sorted rows, as it would when partitioning by value, but
    the file count scales with the table size rather than the column's cardinality.
    """

    column: str
    count: int

    @classmethod
    def for_size(cls, spark: SparkSession, column: str, table_bytes: int) -> BucketSpec:
        """Choose a bucket count for the table size, preferring the shuffle partition count if it is close.

        When the counts match, rows just joined on ``column`` can be written without a second shuffle.
        """
        target_count = max(MIN_BUCKETS, math.ceil(table_bytes / BYTES_PER_BUCKET))
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        is_near_target = (
            target_count > MIN_BUCKETS
            and target_count / 4 <= shuffle_partitions <= target_count * 16
        )
        return cls(column, shuffle_partitions if is_near_target else target_count)

    def of(self, value: Column) -> Column:
        """Return a value's bucket ID. It matches the partition ID from ``arrange``, giving one file per bucket."""
        return F.pmod(F.hash(value), F.lit(self.count))

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, self.column)


class Snapshot:
    """Parquet data files plus a metadata file that holds their schema and properties.

    The metadata is written last and commits the snapshot, which cannot be read without it. It also
    preserves the schema of an empty snapshot.
    """

    def __init__(self, location: Location, **properties: Any):
        self.location = location
        self._own_properties = properties
        self._description_file = location / "_table.json"

    def write(self, df: DataFrame, partition_by: str | None = None) -> Snapshot:
        """Write the snapshot, optionally partitioned by ``partition_by``."""
        df.write.parquet(self.location.uri, partitionBy=partition_by)
        return self._describe(df.schema, partition_by=partition_by)

    def write_partitions(
        self, df: DataFrame, partition_by: str, previous: Snapshot | None
    ) -> Snapshot:
        """Write the partitions present in ``df`` and reference the rest from the ``previous`` sibling snapshot."""
        if previous and previous.partition_column() != partition_by:
            raise ValueError(
                f"{previous.location} is not partitioned by {partition_by}"
            )
        df.hint("rebalance", partition_by).write.parquet(
            self.location.uri, partitionBy=partition_by
        )
        written = self.location.children()
        previous_partitions = previous._partitions() if previous else {}
        inherited = {
            folder: owner
            for folder, owner in previous_partitions.items()
            if folder not in written
        }
        return self._describe(df.schema, partition_by=partition_by, borrowed=inherited)

    def write_buckets(
        self, df: DataFrame, buckets: BucketSpec, prepartitioned: bool = False
    ) -> Snapshot:
        """Write sorted buckets for ``lookup``. Set ``prepartitioned`` to skip the shuffle if ``df`` matches ``buckets``."""
        (
            (df if prepartitioned else buckets.arrange(df))
            .withColumn(BUCKET, buckets.of(F.col(buckets.column)))
            .sortWithinPartitions(BUCKET, buckets.column)
            .write.parquet(self.location.uri, partitionBy=BUCKET)
        )
        return self._describe(df.schema, partition_by=BUCKET, buckets=asdict(buckets))

    def write_sorted(self, df: DataFrame, columns: Sequence[str]) -> Snapshot:
        """Write sorted rows so that a filter on the first column reads one small page per requested value."""
        writer = df.orderBy(*columns).write.option(
            "parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE
        )
        writer.parquet(self.location.uri)
        return self._describe(df.schema, partition_by=None)

    def read(self) -> DataFrame:
        return self._as_written(self._files())

    def lookup(self, column: str, value: str) -> DataFrame:
        """Return the rows where ``column`` equals ``value``, pruning buckets if bucketed by that column."""
        predicate = F.col(column) == value
        buckets = self.buckets()
        if buckets and buckets.column == column:
            predicate &= F.col(BUCKET) == buckets.of(F.lit(value))
        return self._as_written(self._files().where(predicate))

    def exists(self) -> bool:
        try:
            return bool(self._description)
        except TableNotWrittenError:
            return False

    def properties(self) -> dict[str, Any]:
        return self._description["properties"]

    def set_properties(self, **properties: Any) -> None:
        self._store(self._description | {"properties": self.properties() | properties})

    def buckets(self) -> BucketSpec | None:
        spec = self._description.get("buckets")
        return BucketSpec(**spec) if spec else None

    def partition_column(self) -> str | None:
        return self._description["partition_by"]

    def borrowed(self) -> dict[str, str]:
        """Map each inherited partition directory to the name of the sibling snapshot that stores it."""
        return self._description.get("borrowed", {})

    def schema(self) -> StructType:
        return StructType.fromJson(self._description["schema"]).toNullable()

    def stored_schema(self) -> StructType:
        """Return the physical schema that external readers see, including any bucket column."""
        return self.schema().add(BUCKET, "integer") if self.buckets() else self.schema()

    def _partitions(self) -> dict[str, str]:
        written = (
            name
            for name in self.location.children()
            if name.startswith(f"{self.partition_column()}=")
        )
        return self.borrowed() | dict.fromkeys(written, self.location.name)

    def _files(self) -> DataFrame:
        spark = self.location.spark
        schema = self.stored_schema()
        inherited = self.borrowed()
        dfs = [spark.read.schema(schema).parquet(self.location.uri)]
        for source in map(self.location.sibling, sorted(set(inherited.values()))):
            paths = [
                (source / folder).uri
                for folder, owner in inherited.items()
                if owner == source.name
            ]
            dfs.append(
                spark.read.schema(schema).option("basePath", source.uri).parquet(*paths)
            )
        return union_all(dfs)

    def _as_written(self, df: DataFrame) -> DataFrame:
        """Restore the column order and drop any bucket column, since Spark appends the partition column on read."""
        return df.select(self.schema().names) if self.partition_column() else df

    def _describe(self, schema: StructType, **layout: Any) -> Snapshot:
        self._store(
            {"properties": self._own_properties, **layout, "schema": schema.jsonValue()}
        )
        return self

    def _store(self, metadata: dict[str, Any]) -> None:
        self._description_file.write_text(json.dumps(metadata))
        self._description = metadata

    @cached_property
    def _description(self) -> dict[str, Any]:
        text = (
            self._description_file.read_text()
            if self._description_file.exists()
            else ""
        )
        try:
            return json.loads(text)
        except json.JSONDecodeError:
            raise TableNotWrittenError(
                f"No finished table at {self.location}"
            ) from None


def read_snapshots(snapshots: Sequence[Snapshot], position_column: str) -> DataFrame:
    """Read same-schema sibling snapshots in one scan, adding each row's 1-based snapshot index as ``position_column``."""
    last = snapshots[-1]
    reader = last.location.spark.read.schema(last.schema()).option(
        "recursiveFileLookup", True
    )
    names = [snapshot.location.name for snapshot in snapshots]
    snapshot_name = F.split_part(
        "_metadata.file_path", F.lit("/"), F.lit(-3 if last.partition_column() else -2)
    )
    df = reader.parquet(*(snapshot.location.uri for snapshot in snapshots))
    return df.withColumn(position_column, F.array_position(F.lit(names), snapshot_name))


def list_numbered_folders(location: Location, prefix: str) -> list[str]:
    """List the ``<prefix><number>`` folders at a location, oldest first."""
    return sorted(name for name in location.children() if name.startswith(prefix))


def next_folder_name(location: Location, prefix: str) -> str:
    last_number = max(
        (
            int(name.removeprefix(prefix))
            for name in list_numbered_folders(location, prefix)
        ),
        default=0,
    )
    return f"{prefix}{last_number + 1:09d}"
