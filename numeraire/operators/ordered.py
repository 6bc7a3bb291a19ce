"""Exact ranking and run detection for skewed groups that may be too large for one task.

A window processes each group in a single task. Here, large groups are first range-partitioned into
blocks; the window runs per block, and its results are corrected using a small per-block summary. If no
group is large, the summary is empty and Spark removes the correction from the plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 10_000

# Caps the size of every broadcast in this module; larger inputs use larger blocks instead.
MAX_CUTS = 100_000

# Group size thresholds, in sampled cut points: a group is never large below the first and always large from
# the second. In between, it is large if it accounts for at least half of one core's share of the work.
MIN_CUTS, ALWAYS_LARGE = 4, 100


def _with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    identity: Sequence[str],
    rows_per_block: int,
) -> DataFrame:
    """Add a ``_large`` flag and a ``_block`` ID that increases with ``order`` within a group, keeping all rows.

    About one row in ``rows_per_block`` is sampled as a cut point by hashing ``identity``, which is
    deterministic across task retries. Rows between cut points get an even block ID, and rows equal to a
    cut point get an odd one. A very frequent value is almost certain to become a cut point.
    """
    count = F.col("count")
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    while True:
        sampled = df.where(
            F.pmod(F.xxhash64(*identity), F.lit(rows_per_block)) == 0
        ).groupBy(*keys)
        sizes = sampled.count().agg(
            F.sum(count), F.sum(F.when(count >= MIN_CUTS, count)), F.max(count)
        )
        total_cuts, eligible_cuts, max_group_cuts = (
            size or 0 for size in sizes.first()
        )
        skew_threshold = max(MIN_CUTS, min(total_cuts // (2 * num_cores), ALWAYS_LARGE))
        if max_group_cuts < skew_threshold:
            return df.withColumns({"_large": F.lit(False), "_block": F.lit(0)})
        if eligible_cuts <= MAX_CUTS:
            break
        rows_per_block *= math.ceil(2 * eligible_cuts / MAX_CUTS)

    cuts_by_group = (
        sampled.agg(
            F.sort_array(F.collect_set(order)).alias("_cuts"),
            F.count("*").alias("count"),
        )
        .where(count >= skew_threshold)
        .drop("count")
    )
    cuts, cut_index = F.col("_cuts"), F.col("_passed")
    df = df.join(F.broadcast(cuts_by_group), list(keys), "left").withColumn(
        "_passed", F.lit(0)
    )
    # Binary search for the number of cut points at or below the row's order value, one bit per step.
    for bit in reversed(range(max_group_cuts.bit_length())):
        can_advance = F.try_element_at(cuts, cut_index + 2**bit) <= F.col(order)
        df = df.withColumn(
            "_passed", cut_index + F.when(can_advance, 2**bit).otherwise(0)
        )
    on_cut = F.when(F.get(cuts, cut_index - 1) == F.col(order), 1).otherwise(0)
    return df.withColumns(
        {"_large": cuts.isNotNull(), "_block": 2 * cut_index - on_cut}
    ).drop(cuts, cut_index)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    identity: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``group_size`` and each row's ``rank`` by ``order`` within its group, with SQL ``RANK`` semantics.

    ``keys`` and ``order`` must not be null. ``identity`` uniquely identifies a row within its group.
    """
    blocked = _with_blocks(df, keys, order, identity, rows_per_block)

    group_window = Window.partitionBy(*keys).orderBy("_block")
    offsets = (
        blocked.where("_large")
        .groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            (F.sum("count").over(group_window) - F.col("count")).alias("_before"),
            F.sum("count").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )

    # All rows in an odd block have the same rank, so they can be salted across partitions.
    salt = F.when(F.col("_block") % 2 == 1, F.xxhash64(*identity))
    block_window = Window.partitionBy(*keys, "_block", salt).orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        blocked.withColumns(
            {
                "_rank": F.rank().over(block_window),
                "_size": F.count("*").over(full_block_window),
            }
        )
        .join(F.broadcast(offsets), [*keys, "_block"], "left")
        .select(
            *df.columns,
            (F.zeroifnull("_before") + F.col("_rank")).alias("rank"),
            F.coalesce("_total", "_size").alias("group_size"),
        )
    )


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value``, using null-safe equality.

    The output has the keys, ``run_no`` (1-based), the value, ``length``, ``start`` and ``next_start``. The
    last two are structs of the ``order`` columns from the first row of this run and of the next.
    ``keys`` must not be null and ``order`` must be unique within a group.
    """
    blocked = _with_blocks(
        df.withColumn("start", F.struct(*order)), keys, "start", order, rows_per_block
    )
    runs = _find_runs_in_blocks(blocked, keys, value)

    is_tail = F.col("next_start").isNull()
    is_continuation = F.col("_continues") & (F.col("run_no") == 1)
    return (
        runs.join(
            F.broadcast(_resolve_block_boundaries(runs.where("_large"), keys, value)),
            [*keys, "_block"],
            "left",
        )
        .where(~is_continuation.eqNullSafe(True))
        .select(
            *keys,
            (F.zeroifnull("_offset") + F.col("run_no")).alias("run_no"),
            value,
            (
                F.col("length") + F.zeroifnull(F.when(is_tail, F.col("_tail_extra")))
            ).alias("length"),
            "start",
            F.coalesce("next_start", "_tail_end").alias("next_start"),
        )
    )


def _find_runs_in_blocks(
    blocked: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Find the runs of equal values within each block independently."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("start")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("_position")
    run_starts = blocked.withColumns(
        {
            "_position": F.row_number().over(block_window),
            "_end": F.count("*").over(full_block_window) + 1,
            "_repeats": F.lag(value).over(block_window).eqNullSafe(F.col(value)),
        }
    ).where((position == 1) | ~F.col("_repeats"))
    return run_starts.withColumns(
        {
            "run_no": F.row_number().over(block_window),
            "length": F.coalesce(F.lead(position).over(block_window), "_end")
            - position,
            "next_start": F.lead("start").over(block_window),
        }
    )


def _resolve_block_boundaries(
    runs: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the per-block corrections needed to merge runs across block boundaries.

    ``_continues`` is true if the block's first run continues the previous run. ``_offset`` converts
    block-level run numbers to group-level ones. The block's last run extends ``_tail_extra`` rows into
    later blocks, up to ``_tail_end``.
    """
    group_window = Window.partitionBy(*keys).orderBy("_block")
    head = F.col("head")
    is_continuation = F.col("_continues")
    new_run_count = F.col("runs") - is_continuation.cast("int")
    matches_previous_tail = (
        F.lag("tail_value").over(group_window).eqNullSafe(head[value])
    )
    # Blocks with the same number of preceding runs all extend or end the same run.
    run_window = Window.partitionBy(*keys, "runs_before")
    return (
        runs.groupBy(*keys, "_block")
        .agg(
            F.count("*").alias("runs"),
            F.min_by(F.struct(value, "length", "start", "next_start"), "run_no").alias(
                "head"
            ),
            F.max_by(value, "run_no").alias("tail_value"),
        )
        .withColumn(
            "_continues",
            (F.row_number().over(group_window) > 1) & matches_previous_tail,
        )
        .withColumn(
            "runs_before", F.sum(new_run_count).over(group_window) - new_run_count
        )
        .withColumns(
            {
                "extra": F.sum(F.when(is_continuation, head["length"])).over(
                    run_window
                ),
                "end": F.max(
                    F.when(is_continuation, head["next_start"]).otherwise(head["start"])
                ).over(run_window),
            }
        )
        .select(
            *keys,
            "_block",
            is_continuation,
            (F.col("runs_before") - is_continuation.cast("int")).alias("_offset"),
            F.lead("extra").over(group_window).alias("_tail_extra"),
            F.lead("end").over(group_window).alias("_tail_end"),
        )
    )
