"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from numeraire.errors import TableNotWrittenError
from numeraire.frames import union_all
from numeraire.locations import Location, materialize, get_shared_scratch_dir
from numeraire.sinks.key_ranges import build_range_predicate
from numeraire.sinks.snapshot import (
    BucketSpec,
    Snapshot,
    next_folder_name,
    list_numbered_folders,
    read_snapshots,
)

MAX_LOADS = 16
MAX_BROADCAST_KEYS = 1_000_000
LARGE_LOAD_BYTES = 256 * 2**20

_DELETED, _LOAD = "_deleted", "_load"
_LOAD_PREFIX = "load-"


class KeyedTable:
    """A merge-on-read table that supports upserts by key, for one writer at a time.

    Each change is appended as a new numbered *load*, and reads resolve each key to its latest version.
    Writes are therefore atomic and never modify existing files, and their cost depends on the size of
    the change rather than the table. Once there are ``MAX_LOADS`` loads, the small recent ones are
    compacted into one.

    Args:
        key: the upsert key columns. A load's rows for a key replace all existing rows for that key.
        version: columns that order the versions of a key. A lower version never replaces a higher one,
            regardless of arrival order. On ties, or without version columns, the later load wins.
        buckets: bucket spec for each load, for fast ``lookup``.
        sort: sort each load by key instead of bucketing, for fast ``read_matching``.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        version: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        sort: bool = False,
        **properties: Any,
    ):
        self.location = location
        self.key = list(key)
        self._version = list(version)
        self._buckets = buckets
        self._sort = sort
        self._properties = {
            **properties,
            "key": self.key,
            "version": self._version,
            "sort": sort,
        }
        # Committed loads are immutable, so their metadata can be cached.
        self._load = lru_cache(2 * MAX_LOADS)(lambda name: Snapshot(location / name))

    @classmethod
    def open(cls, location: Location) -> KeyedTable:
        """Open an existing table with the key, version columns and layout it was written with."""
        latest_load = cls(location, key=())._required_loads()[-1]
        properties = latest_load.properties()
        return cls(
            location,
            properties["key"],
            properties["version"],
            latest_load.buckets(),
            properties.get("sort", False),
        )

    def exists(self) -> bool:
        return bool(self._loads())

    def read(self) -> DataFrame:
        loads = self._required_loads()
        unchanged_rows, candidates = self._settled_and_contested(loads)
        return _drop_tombstones(
            self._winners(loads, candidates).unionByName(unchanged_rows)
        )

    def read_with_action(self) -> DataFrame:
        """Read the table with an ``action`` column describing the latest load's effect on each key.

        The action is ``inserted``, ``updated`` or ``unchanged``.
        """
        loads = self._required_loads()
        latest_load_number = len(loads) - 1
        key_window = self._newest_first().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        key_existed = F.min(_LOAD).over(key_window) < latest_load_number
        action = (
            F.when(F.col(_LOAD) < latest_load_number, "unchanged")
            .when(key_existed, "updated")
            .otherwise("inserted")
        )
        unchanged_rows, candidates = self._settled_and_contested(loads)
        latest_rows = self._winners(loads, candidates.withColumn("action", action))
        return _drop_tombstones(
            latest_rows.unionByName(
                unchanged_rows.withColumn("action", F.lit("unchanged"))
            )
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row in ``keys``, which has some or all of the key columns.

        With at most ``MAX_BROADCAST_KEYS`` distinct keys, the keys are broadcast to avoid shuffling stored rows
        for the join. A range predicate on their first column is also pushed down to the scan, so only a few
        rows around each key are read from sorted loads.
        """
        loads = self._required_loads()
        collected_keys = keys.distinct().limit(MAX_BROADCAST_KEYS + 1).toArrow()
        candidates = read_snapshots(loads, _LOAD)
        if len(collected_keys) <= MAX_BROADCAST_KEYS:
            candidates = candidates.where(
                build_range_predicate(keys.columns[0], collected_keys.column(0))
            )
            keys = F.broadcast(
                keys.sparkSession.createDataFrame(collected_keys, keys.schema)
            )
        return _drop_tombstones(
            self._winners(loads, candidates.join(keys, keys.columns, "left_semi"))
        )

    def lookup(self, column: str, value: str) -> DataFrame:
        """Return the current rows where ``column`` equals ``value``, using bucket pruning where possible."""
        if column not in self.key:
            return self.read().where(F.col(column) == value)
        loads = self._required_loads()
        return _drop_tombstones(
            self._winners(
                loads,
                _union_with_load_number([load.lookup(column, value) for load in loads]),
            )
        )

    def upsert(
        self,
        df: DataFrame,
        delete_where: Column | None = None,
        batch: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key; keys whose rows match ``delete_where`` are deleted instead.

        If the latest load has the same ``batch`` id, the call is a replay and nothing is written.
        Returns the rows stored for this change.
        """
        load = self._replayed(batch)
        if load is None:
            self._merge_if_due()
            is_deleted = (
                F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            load = self._write(
                df.withColumn(_DELETED, is_deleted), new_keys_only=False, batch=batch
            )
        return load.read().drop(_DELETED)

    def insert_unseen(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Insert one row for each key that is not already in the table, and return the inserted rows.

        Rows that share a key must be exact duplicates. Replaying the latest ``batch`` writes nothing and
        returns the same rows again.
        """
        load = self._replayed(batch)
        if load is None:
            self._merge_if_due()
            with get_shared_scratch_dir(df.sparkSession).temporary_child(
                "arrivals"
            ) as staging_dir:
                new_rows = df.distinct()
                if self.exists():
                    staged_rows = materialize(new_rows, staging_dir)
                    new_rows = staged_rows.join(
                        self.read_matching(staged_rows.select(self.key)),
                        self.key,
                        "left_anti",
                    )
                new_rows = new_rows.select(*df.columns, F.lit(False).alias(_DELETED))
                load = self._write(new_rows, new_keys_only=True, batch=batch)
        return load.read().drop(_DELETED)

    def superseded_folders(self) -> list[str]:
        """List the folders of compacted or abandoned loads, which can be deleted once no reader is using them."""
        active_folders = [load.location.uri for load in self._required_loads()]
        folders = [(self.location / name).uri for name in self._load_names()]
        return [
            folder
            for folder in folders
            if folder < active_folders[-1] and folder not in active_folders
        ]

    def _settled_and_contested(
        self, loads: list[Snapshot]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those known to be current and candidates to deduplicate, tagged with their load number.

        When a large base load is followed by few changes, this avoids shuffling its unchanged rows.
        """
        base, *deltas = (load.read() for load in loads)
        if (
            deltas
            and not _have_disjoint_keys(loads)
            and loads[0].location.size() >= LARGE_LOAD_BYTES
        ):
            changed_keys = union_all(deltas).select(self.key)
            if changed_keys.count() <= MAX_BROADCAST_KEYS:
                join_condition = [
                    base[name].eqNullSafe(changed_keys[name]) for name in self.key
                ]
                matched_rows = base.join(
                    F.broadcast(changed_keys), join_condition, "left_semi"
                )
                return base.join(
                    F.broadcast(changed_keys), join_condition, "left_anti"
                ), _union_with_load_number([matched_rows, *deltas])
        return base.where("false"), _union_with_load_number([base, *deltas])

    def _winners(self, loads: list[Snapshot], candidates: DataFrame) -> DataFrame:
        """Return each key's latest rows, including tombstones, from ``candidates`` tagged with load numbers."""
        if len(loads) > 1 and not _have_disjoint_keys(loads):
            candidates = candidates.withColumn(
                "_rank", F.rank().over(self._newest_first())
            ).where("_rank = 1")
        return candidates.drop(_LOAD, "_rank")

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(
            *map(F.desc, [*self._version, _LOAD])
        )

    def _merge_if_due(self) -> None:
        """Compact recent loads once the table has ``MAX_LOADS`` loads.

        Older loads are skipped while they are larger than all later ones combined, so large loads are rarely rewritten.
        """
        loads = self._loads()
        if len(loads) < MAX_LOADS:
            return
        sizes = [load.location.size() for load in loads]
        while len(loads) > 2 and sizes[0] > sum(sizes[1:]):
            del loads[0], sizes[0]
        compacted = self._winners(
            loads, _union_with_load_number([load.read() for load in loads])
        )
        self._write(
            compacted,
            new_keys_only=_have_disjoint_keys(loads),
            covers_from=loads[0].properties()["covers_from"],
        )

    def _replayed(self, batch: str | None) -> Snapshot | None:
        loads = self._loads() if batch else []
        return (
            loads[-1]
            if loads and loads[-1].properties().get("batch") == batch
            else None
        )

    def _write(self, df: DataFrame, **properties: Any) -> Snapshot:
        name = next_folder_name(self.location, _LOAD_PREFIX)
        load = Snapshot(
            self.location / name,
            **{"covers_from": name, **self._properties, **properties},
        )
        if self._buckets:
            return load.write_buckets(df, self._buckets)
        return load.write_sorted(df, self.key) if self._sort else load.write(df)

    def _load_names(self) -> list[str]:
        return list_numbered_folders(self.location, _LOAD_PREFIX)

    def _loads(self) -> list[Snapshot]:
        """Return the committed loads that have not been superseded by compaction, oldest first."""
        loads: list[Snapshot] = []
        for name in reversed(self._load_names()):
            is_superseded = loads and name >= loads[0].properties()["covers_from"]
            if not is_superseded and (load := self._load(name)).exists():
                loads.insert(0, load)
        return loads

    def _required_loads(self) -> list[Snapshot]:
        loads = self._loads()
        if not loads:
            raise TableNotWrittenError(f"No finished table at {self.location}")
        return loads


def _have_disjoint_keys(loads: list[Snapshot]) -> bool:
    return all(load.properties()["new_keys_only"] for load in loads)


def _union_with_load_number(dfs: list[DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn(_LOAD, F.lit(load_number)) for load_number, df in enumerate(dfs)
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {_DELETED}").drop(_DELETED)
