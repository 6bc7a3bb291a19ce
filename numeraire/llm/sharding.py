"""Document sharding with best-fit decreasing bin packing, keeping each group of documents in one shard.

Groups of equal size are interchangeable, so packing a histogram of group sizes gives exactly the same shard
sizes as placing each group individually. A corpus of ``n`` bytes has fewer than ``sqrt(2 n)`` distinct group
sizes. Only the histogram is collected to the driver; groups and rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numeraire.frames import literal_rows
from numeraire.llm.corpus import sha256_bytes, sanitize_text
from numeraire.llm.search_tree import SearchTree
from numeraire.locations import materialize

# Per-document storage overhead in a shard, excluding the text.
RECORD_BYTES = 16

# Number of salt buckets per key, so that its rows can be numbered in parallel.
NUM_BUCKETS = 4096
# Bin size for the range join between groups of equal size and their placements.
STRETCH = 1024


class Placement(NamedTuple):
    """Assignment to ``shard`` of groups ``first`` through ``last`` among those of ``group_size`` bytes."""

    group_size: int
    first: int
    last: int
    shard: int


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (zero-based within a shard) for each row.

    Pass either ``capacity`` in bytes, to use as few shards as the heuristic allows, or ``shard_count``, to get
    that many shards of nearly equal size. Rows with the same ``group_by`` value share a shard, with null treated
    as empty; an oversized group gets its own shard. Ties are broken by hash, so slot order is pseudorandom but
    deterministic. Duplicate rows and rows with a null id each get their own slot.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("Give either a positive capacity or a positive shard count.")
    df = materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(sanitize_text()).cast("bigint") + RECORD_BYTES).alias(
                "size"
            ),
            F.crc32(sanitize_text()).alias("text_crc32"),
            sha256_bytes(sanitize_text(F.col(group_by).cast("string"))).alias("group"),
        )
    )
    groups = materialize(df.groupBy("group").agg(F.sum("size").alias("group_size")))

    histogram = (
        groups.groupBy("group_size")
        .count()
        .toArrow()
        .sort_by([("group_size", "descending")])
    )
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    capacity = capacity or compute_balanced_capacity(sizes, counts, shard_count)
    placements = best_fit_decreasing(
        zip(map(int, sizes), map(int, counts)), capacity, shard_count
    )

    sharded_df = materialize(
        df.join(materialize(_apply_placements(groups, placements)), "group").drop(
            "group"
        )
    )
    numbered_df = _with_row_numbers(
        sharded_df, "shard", ["doc_id", "text_crc32", "size"]
    )
    return numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    texts = docs.select("doc_id", sanitize_text().alias("text")).distinct()
    join_condition = assignment["doc_id"].eqNullSafe(texts["doc_id"]) & (
        assignment["text_crc32"] == F.crc32(texts["text"])
    )
    df = assignment.join(texts, join_condition).select(
        "shard", "slot", assignment["doc_id"], "text"
    )
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, max_shards: int | None = None
) -> Iterator[Placement]:
    """Assign each group to the fullest shard it fits in, given ``(size, count)`` pairs in descending size order.

    If no shard has enough space, create a new one. Once there are ``max_shards``, overfill the least loaded instead.
    """
    shards, num_shards = SearchTree(), 0
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            best_fit = shards.ceiling((size, 0))
            if best_fit is None and num_shards != max_shards:
                free_bytes, shard = capacity, num_shards
                num_shards += 1
            else:
                free_bytes, shard = best_fit or shards.greatest()
                shards.remove((free_bytes, shard))
            # Assign in bulk: this shard remains the best fit for as long as groups of this size fit in it.
            batch_size = min(count - num_assigned, max(1, free_bytes // size))
            shards.add((free_bytes - batch_size * size, shard))
            yield Placement(size, num_assigned, num_assigned + batch_size - 1, shard)
            num_assigned += batch_size


def compute_balanced_capacity(
    sizes: np.ndarray, counts: np.ndarray, shard_count: int
) -> int:
    """Return the mean shard size, excluding groups that exceed it and their shards. ``sizes`` must be descending."""
    total = int(sizes @ counts)
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * shard_count <= total:
            break
        total = total - size * count
        shard_count = shard_count - count
    return -(-total // shard_count)


def _apply_placements(groups: DataFrame, placements: Iterable[Placement]) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    placements_df = literal_rows(
        groups.sparkSession,
        placements,
        "group_size bigint, first bigint, last bigint, shard int",
    )
    placements_df = placements_df.withColumn(
        "stretch",
        F.explode(F.expr(f"sequence(first DIV {STRETCH}, last DIV {STRETCH})")),
    )
    return (
        _with_row_numbers(groups, "group_size", ["group"])
        .withColumn("stretch", F.expr(f"number DIV {STRETCH}"))
        .join(placements_df, ["group_size", "stretch"])
        .where(F.col("number").between(F.col("first"), F.col("last")))
        .select("group", "shard")
    )


def _with_row_numbers(df: DataFrame, key: str, id_columns: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based ``number`` per key, salting to avoid shuffling a whole key to one partition."""
    df = df.withColumn("part", F.pmod(F.xxhash64(*id_columns), F.lit(NUM_BUCKETS)))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("part")) - F.col(
        "count"
    )
    bucket_offsets = (
        df.groupBy(key, "part").count().select(key, "part", offset.alias("start"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "part").orderBy(*id_columns)) - 1
    )
    return (
        df.join(bucket_offsets, [key, "part"])
        .withColumn("number", F.col("start") + index_in_bucket)
        .drop("part", "start")
    )
