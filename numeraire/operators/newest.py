"""Deduplicate repeated, revised and redelivered records, keeping the latest per key.

Aggregations are used instead of windows to handle key skew: with partial aggregation, each task
shuffles only its latest row per key, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorts the releases of an observation from oldest to newest.
RELEASE_ORDER = ("published_at", "obs_id")

_KEY_HASH = "_key_hash"

# Enough to distinguish most rows in a task. The hash is shuffled too, so a wider range would only add bytes.
_HASHES_PER_CLUSTER = 2**16


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_cols`` from the latest row per key by ``order``, treating null keys as equal.

    See ``aggregate_by_key`` for ``cluster_by``.
    """
    latest = aggregate_by_key(
        df,
        keys,
        latest_struct(order, value_cols).alias("winner"),
        cluster_by=cluster_by,
    )
    return latest.select(*keys, *(f"winner.{name}" for name in value_cols))


def get_latest_records_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, numeric_cols: Iterable[str]
) -> DataFrame:
    """Return the latest numeric values per key by a unique ID. Unlike ``get_latest_records``, this needs no sort."""
    return df.groupBy(*keys).agg(
        *(F.max_by(name, id_col).alias(name) for name in numeric_cols)
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)``, optimized for sort-based aggregates such as ``latest_struct``.

    Sorting is fastest when the first column resolves most comparisons, so a hash of the full key is prepended.
    However, rows are shuffled in sort order, and random order compresses poorly. ``cluster_by`` lists the
    low-cardinality keys: rows that share their values map to a contiguous hash range and stay adjacent.
    """
    key_hash = F.hash(*keys)
    if cluster_by:
        range_start = F.hash(*cluster_by).cast("bigint") * _HASHES_PER_CLUSTER
        key_hash = range_start + F.pmod(key_hash, F.lit(_HASHES_PER_CLUSTER))
    return df.groupBy(key_hash.alias(_KEY_HASH), *keys).agg(*aggregates).drop(_KEY_HASH)


def latest_struct(
    order: Sequence[str], value_cols: Sequence[str], condition: Column | None = None
) -> Column:
    """Build an aggregate returning the latest row by ``order`` that matches ``condition``, as a struct.

    The result is null if no row matches. Nulls in the latest row are preserved. Ties are broken by the
    greatest values, so the result is deterministic.
    """
    row = F.struct(*dict.fromkeys([*order, *value_cols]))
    return F.max(row if condition is None else F.when(condition, row))


def latest_value_per_metric(
    order: Sequence[str], aliases: Mapping[str, str], value_col: str = "obs_value"
) -> list[Column]:
    """Build one aggregate per metric for its latest ``value_col``. ``aliases`` maps metrics to output columns."""
    metric = F.col("metric")
    return [
        latest_struct(order, [value_col], metric == name)[value_col].alias(alias)
        for name, alias in aliases.items()
    ]
