"""Shared context for the tasks of a yearly run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from numeraire.domain import PUBLISHING_LAG, Conventions
from numeraire.sinks.table import Table
from numeraire.sinks.warehouse import Warehouse
from numeraire.sources.tables import InputTables

SILVER_INPUTS = ("indicator_responses", "wage_responses", "country_bronze", "areas")


@dataclass(frozen=True)
class Run:
    """A run's inputs, warehouse, year and conventions, plus the table properties (``stamp``) set on its outputs."""

    inputs: InputTables
    warehouse: Warehouse
    year: int
    conventions: Conventions
    stamp: dict[str, Any]

    @classmethod
    def start(
        cls,
        inputs: InputTables,
        warehouse: Warehouse,
        year: int,
        conventions: Conventions,
    ) -> Run:
        """Create a run, fingerprinting the inputs before reading them so that data arriving mid-run counts as new."""
        input_version = inputs.fingerprint(*SILVER_INPUTS)
        properties = {
            "run_year": year,
            "corrections": conventions.corrections,
            "input_version": input_version,
        }
        return cls(inputs, warehouse, year, conventions, properties)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @property
    def latest_year(self) -> int:
        return self.year - PUBLISHING_LAG

    def can_use(self, table: Table) -> bool:
        """Return whether the table was fully written for the same run year and conventions."""
        return self._agrees(table, "run_year", "corrections")

    def has_written(self, table: Table) -> bool:
        """Return whether the table was fully written by this run or an earlier attempt with identical inputs."""
        return self.stamp["input_version"] is not None and self._agrees(
            table, *self.stamp
        )

    def _agrees(self, table: Table, *keys: str) -> bool:
        properties = table.properties() if table.exists() else {}
        return all(properties.get(key) == self.stamp[key] for key in keys)


@contextmanager
def exclusive_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_year: int,
    conventions: Conventions,
) -> Iterator[Run]:
    """Yield a run while holding an exclusive lock on the yearly tables in ``output_dir``."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.exclusive("yearly"):
        yield Run.start(InputTables(spark, input_dir), warehouse, run_year, conventions)
