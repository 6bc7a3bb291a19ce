"""Write streaming micro-batches to a keyed table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from numeraire.sinks.keyed import KeyedTable
from numeraire.sinks.lock import exclusive

# Processes one micro-batch. The string is the batch's idempotency key, which is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        every: Keep running and poll for new files at this interval, such as ``"5 minutes"``. By default
            the stream stops after processing the files that were available when it started.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream_to_table(
    stream_df: DataFrame,
    table: KeyedTable,
    batch_handler: BatchHandler,
    trigger_config: Pace,
) -> DataFrame:
    """Run the stream through ``batch_handler``, which updates ``table``, then return the table's contents.

    The checkpoint is stored in the table's directory, so the two are moved or dropped together.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{query_id}/{batch_id}")

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_options
    )
    with exclusive(table.location / "_locks"):
        query = writer.start(checkpointLocation=(table.location / "_checkpoint").uri)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not table.exists():
            batch_handler(
                spark.createDataFrame([], stream_df.schema), "before the first file"
            )
        return table.read()


def merge_batch_totals(
    totals_table: KeyedTable,
    updates_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    batch_key: str,
) -> None:
    """Merge a batch's partial totals into the stored totals exactly once.

    ``aggregate`` reduces the partial totals to one row per key.
    """
    if totals_table.exists():
        updates_df = aggregate(
            updates_df.unionByName(
                totals_table.read_matching(updates_df.select(totals_table.key))
            )
        )
    totals_table.upsert(updates_df, batch=batch_key)
