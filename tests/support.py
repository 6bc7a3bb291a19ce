"""Test helpers for writing input tables from Python rows and comparing results."""

from __future__ import annotations

import io
import math
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from numeraire import sql_twins
from numeraire.locations import Location
from numeraire.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_input_file(input_dir: Path | str, table: str, rows: list[dict]) -> Path:
    """Add one Parquet file to an input table. Missing columns are filled with nulls."""
    columns = (column.split(" ") for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename so that a running stream never reads a partial file.
    temp_path = table_dir / "_unfinished"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    return temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def run_sql_equivalent(job_name: str, input_dir: str) -> pa.Table:
    return run_duckdb_query(sql_twins.build_sql_equivalent(job_name), input_dir)


def run_duckdb_query(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting ``columns`` first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual_table) == _column_types(expected_table)
    assert_rows_equal(_to_tuples(actual_table), _to_tuples(expected_table))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right), f"found {left}, wanted {right}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def failing_write(table: str, finished: bool = False) -> Iterator[None]:
    """Make every write to ``table`` fail just before it commits, or just after if ``finished`` is set."""
    original_write_text = Location.write_text

    def write_or_fail(location: Location, text: str) -> None:
        should_fail = f"/{table}/" in location.uri and location.uri.endswith(".json")
        if finished or not should_fail:
            original_write_text(location, text)
        if should_fail:
            raise OSError("The disk failed, for the test")

    with patch.object(Location, "write_text", write_or_fail):
        yield


def count_scanned_rows(spark: SparkSession, directory: Path) -> int:
    """Count the rows that the session's queries have scanned so far from files under ``directory``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    row_counts = {}
    for execution in converters.asJava(status_store.executionsList()):
        if str(directory) in execution.physicalPlanDescription():
            values = converters.asJava(
                status_store.executionMetrics(execution.executionId())
            ).entrySet()
            accumulator_ids = {
                metric.accumulatorId()
                for node in converters.asJava(
                    status_store.planGraph(execution.executionId()).allNodes()
                )
                if node.name().startswith("Scan") and str(directory) in node.desc()
                for metric in converters.asJava(node.metrics())
                if metric.name() == "number of output rows"
            }
            row_counts |= {
                entry.getKey(): entry.getValue()
                for entry in values
                if entry.getKey() in accumulator_ids
            }
    return sum(int(count.replace(",", "")) for count in row_counts.values())


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files under ``directory``. Spark never reuses these file names."""
    return set(directory.rglob("*.parquet"))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    """Build a sort key with exact values first so that floating-point rounding cannot reorder keyed rows."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    ]
    null_flags = [value is None for value in row]
    return [
        exact_values,
        null_flags,
        [float(f"{value:.8g}") for value in row if isinstance(value, float)],
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
