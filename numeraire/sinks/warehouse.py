"""Storage for job outputs: bronze, silver and gold tables, plus reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from numeraire.errors import WritesFailedError
from numeraire.frames import literal_rows
from numeraire.locations import Location, get_shared_scratch_dir
from numeraire.sinks.keyed import KeyedTable
from numeraire.sinks.lock import exclusive
from numeraire.sinks.snapshot import BucketSpec
from numeraire.sinks.table import Table

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
REPORTS = "reports"

MAX_CONCURRENT_WRITES = 8

log = logging.getLogger(__name__)
Result = TypeVar("Result")


class Warehouse:
    """Tables under ``<output_dir>/<layer>/<name>``, each with its layer stored in the ``quality`` property.

    If ``output_dir`` is omitted, a new directory in the cluster's shared scratch space is used, so the
    job becomes a dry run that leaves published data unchanged.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, output_dir)
            if output_dir
            else get_shared_scratch_dir(spark).new_child("output")
        )

    def table(self, layer: str, name: str) -> Table:
        return Table(self.root / layer / name, quality=layer)

    def keyed_table(
        self,
        layer: str,
        name: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        sort: bool = False,
    ) -> KeyedTable:
        return KeyedTable(
            self.root / layer / name, key, version, buckets, sort, quality=layer
        )

    def open(self, layer: str, name: str) -> Table | KeyedTable:
        """Open an existing ``Table`` or ``KeyedTable`` for ``read`` or ``lookup``."""
        table = self.table(layer, name)
        return table if table.exists() else KeyedTable.open(table.location)

    def exclusive(self, job: str) -> AbstractContextManager[None]:
        """Return a lock that prevents concurrent runs of ``job`` in this warehouse."""
        return exclusive(self.root / "_locks" / job)

    def report(
        self, name: str, rows: Sequence[tuple], schema: str, **properties: Any
    ) -> DataFrame:
        """Write job metrics to a small report table and read it back."""
        return (
            self.table(REPORTS, name)
            .overwrite(literal_rows(self.spark, rows, schema), **properties)
            .read()
        )


def write_all(
    spark: SparkSession, writes: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent writes concurrently. All are attempted; any failure raises ``WritesFailedError``."""
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write))
            for name, write in writes.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in failures.items():
        log.error("Writing %s failed: %s", name, error)
    if failures:
        raise WritesFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
