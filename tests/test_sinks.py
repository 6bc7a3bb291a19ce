"""Tests for table overwrites, upserts, locking and the scratch directory."""

import os
import random
import socket
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from numeraire.errors import RunInProgressError, TableNotWrittenError
from numeraire.frames import literal_rows
from numeraire.locations import Location, materialize, get_shared_scratch_dir
from numeraire.sinks import keyed
from numeraire.sinks.keyed import KeyedTable
from numeraire.sinks.lock import exclusive
from numeraire.sinks.snapshot import BucketSpec
from numeraire.sinks.table import Table
from tests.support import (
    failing_write,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    list_parquet_files,
)


@pytest.fixture
def place(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_rows(
        spark, rows, "key string, version int, amount int"
    )


def test_overwrite_replaces_all_rows_even_in_dynamic_overwrite_mode(
    spark, place, frame
):
    table = Table(place)
    bucket_spec = BucketSpec("key", 8)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite_buckets(
            frame(*((str(number), 1, 1) for number in range(20))), bucket_spec
        )
        table.overwrite_buckets(frame(("a", 2, 2)), bucket_spec)
    assert collect_sorted_rows(table.read()) == [("a", 2, 2)]


def test_lookup_reads_only_matching_bucket(place, frame, tmp_path):
    rows = [(key, 1, 1) for key in ("a/b", "A/B", "é'\"", " ", *map(str, range(30)))]
    table = Table(place).overwrite_buckets(frame(*rows), BucketSpec("key", 8))
    (matching_file,) = table.lookup("key", "a/b").select(F.input_file_name()).first()
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name not in matching_file:
            file.write_text("made unreadable for the test")
    assert collect_sorted_rows(table.lookup("key", "a/b")) == [("a/b", 1, 1)]


def test_reading_uncommitted_table_raises(place, frame):
    with failing_write("table"), pytest.raises(OSError):
        Table(place).overwrite(frame(("b", 1, 1)))
    with pytest.raises(TableNotWrittenError):
        Table(place).read()


def test_overwrite_is_atomic_and_preserves_reader_snapshots(place, frame):
    snapshot_df = Table(place).overwrite(frame(("a", 1, 1))).read()
    with pytest.raises(Exception, match="for the test"):
        Table(place).overwrite(
            snapshot_df.withColumn(
                "amount", F.raise_error("A task failed, for the test").cast("int")
            )
        )
    with failing_write("table"), pytest.raises(OSError):
        Table(place).overwrite(frame(("b", 1, 1)))
    assert collect_sorted_rows(Table(place).read()) == [("a", 1, 1)]

    Table(place).overwrite(frame(("c", 1, 1)))
    assert (
        collect_sorted_rows(Table(place).read()),
        collect_sorted_rows(snapshot_df),
    ) == ([("c", 1, 1)], [("a", 1, 1)])
    assert len(Table(place).superseded_folders()) == 3


def test_partition_overwrite_preserves_existing_files_and_reader_snapshots(
    place, frame, tmp_path
):
    initial_rows = [("a", 1, 1), ("b", 2, 1), ("c", None, 1)]
    snapshot_df = (
        Table(place).overwrite_partitions(frame(*initial_rows), "version").read()
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    with failing_write("table"), pytest.raises(OSError):
        Table(place).overwrite_partitions(frame(("x", 1, 9)), "version")
    assert collect_sorted_rows(Table(place).read()) == initial_rows

    Table(place).overwrite_partitions(frame(("d", 2, 2), ("e", 3, 2)), "version")
    assert collect_sorted_rows(Table(place).read()) == [
        ("a", 1, 1),
        ("c", None, 1),
        ("d", 2, 2),
        ("e", 3, 2),
    ]
    assert collect_sorted_rows(snapshot_df) == initial_rows
    assert files_before < set(tmp_path.rglob("*.parquet"))
    assert len(list(Path(Table(place).current.location.uri).rglob("*.parquet"))) == 2


def test_version_is_superseded_only_when_its_partitions_are_unreferenced(place, frame):
    for rows in ([("a", 1, 1), ("b", 2, 1)], [("c", 2, 2)], [("d", 2, 3)], []):
        table = Table(place).overwrite_partitions(frame(*rows), "version")
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("d", 2, 3)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "version-000000002"
    ]
    with pytest.raises(ValueError, match="not partitioned by key"):
        table.overwrite_partitions(frame(("a", 1, 1)), "key")


@pytest.mark.parametrize("large_from", [0, keyed.LARGE_LOAD_BYTES])
@pytest.mark.parametrize("versioned", [False, True])
def test_upserts_and_deletes_match_dict_reference(
    place, frame, monkeypatch, versioned, large_from
):
    monkeypatch.setattr(keyed, "LARGE_LOAD_BYTES", large_from)
    monkeypatch.setattr(keyed, "MAX_LOADS", 3)
    table = KeyedTable(place, ["key"], ["version"] * versioned)
    rng = random.Random(3)
    latest_by_key = {}
    for _ in range(8):
        rows = [
            (key, rng.randrange(4), rng.choice([None, 1, 2, 3]))
            for key in rng.sample([*"abcdefg", None], 4)
        ]
        table.upsert(frame(*rows), delete_where=F.col("amount") == 1)
        for key, version, amount in rows:
            if (
                not versioned
                or key not in latest_by_key
                or version >= latest_by_key[key][1]
            ):
                latest_by_key[key] = (key, version, amount)
        actual = collect_sorted_rows(table.read())
        assert sorted(actual, key=str) == sorted(
            (row for row in latest_by_key.values() if row[2] != 1), key=str
        )
    assert table.superseded_folders()


def test_compacting_small_loads_does_not_rewrite_large_load(
    spark, place, frame, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LOADS", 3)
    table = KeyedTable(place, ["key"])
    table.upsert(
        spark.range(50_000).selectExpr(
            "string(id) AS key", "0 AS version", "0 AS amount"
        )
    )
    for amount in range(1, 5):
        table.upsert(
            frame(("0", 0, amount), (str(amount), 0, None)),
            delete_where=F.isnull("amount"),
        )

    assert "load-000000001" not in [
        Path(folder).name for folder in table.superseded_folders()
    ]
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("amount"))) == [
        (50_000 - 4, 4)
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_keys_are_broadcast_only_within_limit(
    spark, place, frame, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    table = KeyedTable(place, ["key"])
    table.upsert(frame(("a", 1, 1), ("b", 1, 1), ("c", 1, 1)))
    table.upsert(frame(("a", 1, 2), ("b", 1, 2)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read_matching(
            frame(("a", 0, 0), ("c", 0, 0), ("z", 0, 0)).select("key")
        )
        assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
        assert collect_sorted_rows(matched_df) == [("a", 1, 2), ("c", 1, 1)]


@pytest.mark.parametrize(
    "key",
    [
        "(id - 4000) * 1000000000000000",
        "date_add('1960-01-01', int(id))",
        'id || "é\'"',
    ],
)
def test_read_matching_returns_all_matches_with_more_keys_than_ranges(
    spark, place, key
):
    df = spark.range(8000).withColumn("key", F.expr(key))
    table = KeyedTable(place, ["key"], sort=True)
    table.upsert(df)
    for step in (7, 16):
        matched_df = table.read_matching(
            df.where(F.col("id") % step == 0).select("key")
        )
        assert collect_sorted_rows(matched_df, "id") == [
            (row_id,) for row_id in range(0, 8000, step)
        ]


@pytest.mark.parametrize("large_from", [0, keyed.LARGE_LOAD_BYTES])
def test_failed_upsert_preserves_existing_rows(place, frame, monkeypatch, large_from):
    monkeypatch.setattr(keyed, "LARGE_LOAD_BYTES", large_from)
    table = KeyedTable(place, ["key"])
    table.upsert(frame(("a", 1, 1), ("b", 1, 1)))
    with failing_write("table"), pytest.raises(OSError):
        table.upsert(frame(("a", 1, 2), ("c", 1, 2)))
    assert collect_sorted_rows(table.read(), "key", "amount") == [("a", 1), ("b", 1)]

    table.upsert(frame(("a", 1, 2), ("c", 1, 2)))
    actions = collect_sorted_rows(table.read_with_action(), "key", "action")
    assert actions == [("a", "updated"), ("b", "unchanged"), ("c", "inserted")]
    assert ("LeftAnti" in get_physical_plan(table.read())) == (large_from == 0)


def test_batch_replay_is_idempotent(place, frame, tmp_path):
    table = KeyedTable(place, ["key"])
    second_batch_df = frame(("a", 1, 1), ("b", 1, 1), ("b", 1, 1))
    table.insert_unseen(frame(("a", 1, 1)), "first")
    assert collect_sorted_rows(table.insert_unseen(second_batch_df, "second")) == [
        ("b", 1, 1)
    ]
    files_before = list_parquet_files(tmp_path)
    assert collect_sorted_rows(table.insert_unseen(second_batch_df, "second")) == [
        ("b", 1, 1)
    ]
    assert list_parquet_files(tmp_path) == files_before


def test_lock_lease_is_renewed_while_holder_is_alive(place):
    with exclusive(place, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), exclusive(place, lease_seconds=2):
            pass
    with exclusive(place, lease_seconds=2):
        pass


def test_lock_from_another_host_expires(place):
    lock_file = place / "elsewhere@1@claim"
    lock_file.write_text("")
    with pytest.raises(RunInProgressError), exclusive(place):
        pass
    os.utime(lock_file.uri, (0, time.time() - 3600))
    with exclusive(place):
        assert lock_file.exists()


def test_lock_from_dead_local_process_is_ignored_immediately(place):
    with subprocess.Popen([sys.executable, "-c", ""]) as exited_process:
        pass
    (place / f"{socket.gethostname()}@{exited_process.pid}@claim").write_text("")
    with exclusive(place):
        pass


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, frame, tmp_path, monkeypatch
):
    df = frame(("a", 1, 1))
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    materialize(df)
    assert list_parquet_files(tmp_path)


def test_shared_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(spark)
