"""Tests for importing per-country tables and a price table without IDs."""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, VALUE_COLUMNS
from numeraire.errors import MissingColumnsError
from numeraire.locations import Location
from numeraire.plans.takeover import country_tables_import
from numeraire.sources import loose_tables
from numeraire.sources.loose_tables import DiscoveredTables
from tests.rows import make_area
from tests.support import collect_sorted_rows, list_parquet_files, write_inputs

PRICES = {
    "year": [2020, 2020],
    "Price (USD per troy ounce)": [1.0, 2.0],
    "Price (USD per kg)": [1.0, 4.0],
}


def add_table_file(base_dir, table_name: str, columns: dict[str, list]) -> None:
    table_dir = base_dir / "tables" / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.table(columns | {"year": pa.array(columns["year"], pa.int32())})
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def inputs(tmp_path):
    aaa_data = {
        COUNTRY_CODE: ["AAA", "AAA"],
        "year": [2020, 2020],
        **dict.fromkeys(VALUE_COLUMNS, [1.0, 8.0]),
    }
    bbb_data = {
        **dict.fromkeys(VALUE_COLUMNS[::-1], [math.nan]),
        "average_wage": [3.0],
        "year": [2019],
        COUNTRY_CODE: ["BBB"],
    }
    for table_name, columns in {
        "c%C3%B4te%2Fnord_bronze": aaa_data,
        "plain_bronze": bbb_data,
        "gold_price": PRICES,
    }.items():
        add_table_file(tmp_path, table_name, columns)
    return write_inputs(
        tmp_path,
        areas=[
            make_area("AAA", "Côte/Nord"),
            make_area("BBB", "Plain"),
            make_area("CCC", "New Land"),
        ],
    )


def test_import_fails_before_writing_when_one_file_is_missing_a_column(
    spark, inputs, tmp_path
):
    add_table_file(
        tmp_path,
        "plain_bronze",
        {
            COUNTRY_CODE: ["BBB"],
            "year": [2020],
            **dict.fromkeys(VALUE_COLUMNS[1:], [1.0]),
        },
    )
    with pytest.raises(
        MissingColumnsError, match="plain_bronze lacks the columns minimum_wage"
    ):
        country_tables_import(spark, inputs, str(tmp_path / "out"))
    assert not list_parquet_files(tmp_path / "out")


def test_task_count_scales_sublinearly_with_table_count(spark, tmp_path):
    def count_read_tasks(num_tables: int) -> int:
        base_dir = tmp_path / str(num_tables)
        sc = spark.sparkContext
        job_group = f"{num_tables} tables"
        for i in range(num_tables):
            add_table_file(base_dir, f"land_{i}", {"year": [i]})
        sc.setJobGroup(job_group, "")
        try:
            df = DiscoveredTables(Location(spark, base_dir / "tables")).read(
                F.lit(True), {"year": "int"}
            )
            assert collect_sorted_rows(df, "source_table", "year") == sorted(
                (f"land_{n}", n) for n in range(num_tables)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    assert 0 < count_read_tasks(600) < 2 * count_read_tasks(100)


def test_file_split_across_tasks_preserves_row_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loose_tables, "BYTES_PER_TASK", 1000)
    monkeypatch.setattr(loose_tables, "BYTES_PER_OPENING", 0)
    monkeypatch.setattr(loose_tables, "ROWS_PER_BATCH", 3)
    add_table_file(tmp_path, "large", {"year": [100], "amount": [100.0]})
    table_dir = tmp_path / "tables" / "large"
    values = pa.array(range(100), pa.int32())
    pq.write_table(
        pa.table(dict.fromkeys(["Amount", "other", "YEAR"], values)),
        table_dir / "older",
        row_group_size=7,
    )
    os.utime(table_dir / "older", (0, 0))
    # Dummy marker, checksum, in-progress and empty files that the reader must ignore.
    for filename, content in {
        "_SUCCESS": "x",
        ".older.crc": "x",
        "next._COPYING_": "x",
        "empty.parquet": "",
    }.items():
        (table_dir / filename).write_text(content)

    df = DiscoveredTables(Location(spark, table_dir.parent)).read(
        F.lit(True), {"year": "int", "amount": "double"}
    )
    assert df.orderBy("load_order").select("year", "amount").collect() == [
        (n, n) for n in range(101)
    ]
