"""A versioned Parquet table with atomic overwrites."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from numeraire.errors import TableNotWrittenError
from numeraire.locations import Location
from numeraire.sinks.snapshot import (
    BucketSpec,
    Snapshot,
    next_folder_name,
    list_numbered_folders,
)

_VERSION_PREFIX = "version-"


class Table:
    """A directory of numbered versions, where the latest committed version is current.

    Each new version is written alongside the previous one. Readers therefore always see a complete table,
    even during a write or after a failed one, and running queries are unaffected.
    """

    def __init__(self, location: Location, **properties: Any):
        self.location = location
        self._own_properties = properties

    @cached_property
    def current(self) -> Snapshot:
        for name in reversed(list_numbered_folders(self.location, _VERSION_PREFIX)):
            if (
                version := Snapshot(self.location / name, **self._own_properties)
            ).exists():
                return version
        raise TableNotWrittenError(f"No finished table at {self.location}")

    def overwrite(
        self, df: DataFrame, partition_by: str | None = None, **properties: Any
    ) -> Table:
        """Overwrite the whole table, optionally partitioning by ``partition_by``."""
        self.current = self._new_version(properties).write(df, partition_by)
        return self

    def overwrite_buckets(
        self,
        df: DataFrame,
        buckets: BucketSpec,
        arranged: bool = False,
        **properties: Any,
    ) -> Table:
        """Overwrite the whole table with a bucketed layout optimized for ``lookup``."""
        self.current = self._new_version(properties).write_buckets(
            df, buckets, arranged
        )
        return self

    def overwrite_partitions(self, df: DataFrame, partition_by: str) -> Table:
        """Overwrite only the partitions present in ``df``. Other partitions are neither read nor copied."""
        previous = self.current if self.exists() else None
        self.current = self._new_version({}).write_partitions(
            df, partition_by, previous
        )
        return self

    def read(self) -> DataFrame:
        return self.current.read()

    def lookup(self, column: str, value: str) -> DataFrame:
        return self.current.lookup(column, value)

    def properties(self) -> dict[str, Any]:
        return self.current.properties()

    def exists(self) -> bool:
        try:
            return self.current.exists()
        except TableNotWrittenError:
            return False

    def superseded_folders(self) -> list[str]:
        """List unreferenced older versions, committed or not. They can be deleted once their readers finish."""
        older_versions = {
            name
            for name in list_numbered_folders(self.location, _VERSION_PREFIX)
            if name < self.current.location.name
        }
        return [
            (self.location / name).uri
            for name in sorted(older_versions - set(self.current.borrowed().values()))
        ]

    def _new_version(self, properties: dict[str, Any]) -> Snapshot:
        return Snapshot(
            self.location / next_folder_name(self.location, _VERSION_PREFIX),
            **self._own_properties | properties,
        )
