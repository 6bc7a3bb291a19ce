"""Exact deduplication, ignoring whitespace, with a two-pass Bloom filter and no Python on the executors.

The first pass counts how many rows set each bit of a blocked Bloom filter and keeps the bits set more than
once. The second pass probes the filter: a row with a bit that no other row set is guaranteed unique and
skips the shuffle. Only the duplicates and about 1% of unique rows (false positives) are shuffled by SHA-256.

The filter is broadcast and never exceeds ``max_filter_bytes``. The default suits about a billion documents;
far beyond that the false positive rate grows, but a unique row is never shuffled more often than a duplicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.frames import with_column_once
from numeraire.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from numeraire.llm.corpus import select_id_and_text, sha256_bytes, sanitize_text
from numeraire.locations import materialize

WHITESPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are hashed with whitespace removed, so null, empty and blank texts are all equal. Each group keeps
    the text with the most code points, breaking ties by the smallest id (nulls last). Identical rows each
    count toward ``group_size`` and get the same result.
    """
    digests = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            F.length("text").alias("length"),
            _normalized_text_hash(F.col("text")).alias("digest"),
        )
    )
    unique, candidates = BloomFilter.of_repeats(
        digests, "digest", max_filter_bytes
    ).split(digests, F.col("digest"))
    # Materialize so that adaptive query execution can split skewed partitions in the join.
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min_by("doc_id", _dedup_sort_key(F.col("length"), F.col("doc_id"))).alias(
                "keep_id"
            ),
            F.count("*").alias("group_size"),
        )
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    return singletons.unionByName(candidates.join(groups, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns. Identical rows are kept once."""
    text = sanitize_text("row.text")
    hashed_rows = with_column_once(
        docs.select(F.struct("*").alias("row")), "digest", _normalized_text_hash(text)
    )
    duplicate_filter = BloomFilter.of_repeats(
        materialize(hashed_rows.select("digest")), "digest", max_filter_bytes
    )
    unique, candidates = duplicate_filter.split(hashed_rows, F.col("digest"))
    sort_key = F.struct(
        _dedup_sort_key(F.length(text), F.col("row.doc_id")),
        F.xxhash64(F.to_json("row")),
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")


def _normalized_text_hash(text: Column) -> Column:
    # Replacing single bytes is several times faster than a regular expression.
    return sha256_bytes(
        reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    )


def _dedup_sort_key(length: Column, doc_id: Column) -> Column:
    return F.struct(-length, doc_id.isNull(), doc_id)
