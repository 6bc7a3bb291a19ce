"""Detect documents that contain much of a benchmark item, even if its passages are reordered or fragmented.

Seeds (n-grams of ``min_match`` words) are looked up in an inverted index of the benchmark. The number of
item words covered by shared seeds is an upper bound on tile coverage, so greedy string tiling only runs on
document-item pairs that could reach the threshold. Case and punctuation are ignored, and each Han character
counts as a word.

The index is broadcast to avoid shuffling the corpus. A benchmark that is too large for one index is split
into shards, and the corpus is scanned once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.frames import union_all
from numeraire.llm.corpus import select_id_and_text, sanitize_text, exclude_documents
from numeraire.llm.ragged import Ragged
from numeraire.llm.tasks import Columns, map_batches, slice_batches
from numeraire.llm.tiling import Tile, greedy_string_tiling
from numeraire.llm.words import split_words_and_ideographs, window_hashes
from numeraire.locations import materialize

MIN_MATCH, MIN_COVERAGE = 4, 0.5
# Bytes of benchmark text per index; the index is about ten times as large.
MAX_INDEX_BYTES = 16 * 2**20

LEAK_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return a row per document-item pair whose ``tiles`` cover at least ``min_coverage`` of the item's words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated, and those with a null id
    are matched as usual. Items and documents with null text or fewer than ``min_match`` words never match.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitize_text().alias("text")
    )
    [total_bytes] = items.agg(F.sum(F.octet_length("text"))).first()
    num_shards = (total_bytes or 0) // max_index_bytes + 1
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            )
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            SeedIndex(shard_items, min_match)
        )

        def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                if leaks := list(index.value.leaks(batch["text"], min_coverage)):
                    row_indices, *columns = map(list, zip(*leaks))
                    yield batch["doc_id"].take(row_indices), batch["text_hash"].take(
                        row_indices
                    ), *columns

        shard_leaks = materialize(map_batches(texts, search_batches, LEAK_SCHEMA))
        index.unpersist()
        return shard_leaks

    return union_all(map(find_shard_leaks, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its highest-coverage leak.

    The leak columns (``item_id``, ``coverage`` and ``tiles``) are null for clean documents. Ties are broken
    by the smallest item id. ``kwargs`` are passed to :func:`find_leaks`.
    """
    leak = F.struct("item_id", "coverage", "tiles")
    top_leaks = materialize(
        find_leaks(docs, benchmark, **kwargs)
        .groupBy(F.struct("doc_id", "text_hash").alias("row"))
        .agg(F.min_by(leak, F.struct(-F.col("coverage"), leak)).alias("leak"))
    )
    doc_keys = select_id_and_text(docs).select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    )
    contaminated = F.col("leak").isNotNull().alias("contaminated")
    return doc_keys.join(top_leaks, "row", "left").select(
        "row.doc_id", contaminated, "leak.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` detects a leak."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **kwargs))


class SeedIndex:
    """Word hashes of the benchmark items, with an inverted index from each seed to its positions."""

    def __init__(self, items: pa.Table, min_match: int):
        self._min_match = min_match
        self._item_ids = items["item_id"].to_pylist()
        self._words = split_words_and_ideographs(
            items["text"].combine_chunks()
        ).hashes()
        self._owners, self._lengths = self._words.owners(), self._words.lengths()
        starts = np.flatnonzero(self._words.remaining() >= min_match)
        seed_ids, seed_hashes = pd.factorize(
            window_hashes(self._words, min_match)[starts]
        )
        self._seeds = pd.Index(seed_hashes)
        self._starts = Ragged.of_lengths(
            starts[np.argsort(seed_ids)], np.bincount(seed_ids)
        )

    def leaks(
        self, texts: pa.Array, min_coverage: float
    ) -> Iterator[tuple[int, int | None, float, list[Tile]]]:
        """Yield (text row index, item id, coverage, tiles) for each leak."""
        words = split_words_and_ideographs(texts).hashes()
        seed_ids = self._seeds.get_indexer(window_hashes(words, self._min_match))
        seeds = words.with_values(
            np.where(words.remaining() >= self._min_match, seed_ids, -1)
        )
        for row in np.flatnonzero(seeds.where(seeds.values >= 0).lengths()).tolist():
            hits = np.flatnonzero(seeds[row] >= 0)
            for item in self._possible_items(seeds[row][hits], min_coverage):
                tiles = greedy_string_tiling(
                    self._words[item], words[row], self._min_match, hits
                )
                coverage = sum(tile.length for tile in tiles) / self._lengths[item]
                if coverage >= min_coverage:
                    yield row, self._item_ids[item], coverage, sorted(tiles)

    def _possible_items(self, seed_ids: np.ndarray, min_coverage: float) -> np.ndarray:
        starts = self._starts.take(np.unique(seed_ids)).values
        covered_positions = np.unique(starts[:, None] + np.arange(self._min_match))
        items, covered_counts = np.unique(
            self._owners[covered_positions], return_counts=True
        )
        return items[covered_counts / self._lengths[items] >= min_coverage]
