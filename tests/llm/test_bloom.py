from collections import Counter

import pytest
from pyspark.sql import functions as F

from numeraire.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from numeraire.llm.corpus import (
    select_id_and_text,
    join_with_prefilter,
    sha256_bytes,
    exclude_documents,
)
from tests.llm.samples import EDGE_CASE_ROWS, count_row_occurrences
from tests.support import get_physical_plan, settings


def ids(df) -> set[int]:
    return set(df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize("max_bytes", [MAX_FILTER_BYTES, 6000])
def test_filter_flags_all_duplicates_with_few_false_positives_even_when_undersized(
    spark, max_bytes
):
    content = F.expr(
        "CASE WHEN id < 10000 THEN 0 WHEN id < 11000 THEN id DIV 2 ELSE id END"
    )
    df = spark.range(30_000).withColumn("digest", sha256_bytes(content.cast("string")))
    unique_rows, candidates = BloomFilter.of_repeats(df, "digest", max_bytes).split(
        df, F.col("digest")
    )
    candidate_ids = ids(candidates)
    assert candidate_ids >= set(range(11_000))
    assert len(candidate_ids) < 11_000 + 0.02 * 19_000
    assert ids(unique_rows) == set(range(30_000)) - candidate_ids
    assert "hashpartitioning" not in get_physical_plan(unique_rows)


@pytest.mark.parametrize(
    ("max_bytes", "most_suspects"), [(MAX_FILTER_BYTES, 2300), (8, 20_000)]
)
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, most_suspects
):
    bloom_filter = BloomFilter.of_keys(spark.range(0, 20_000, 10), "id", max_bytes)
    candidate_ids = ids(bloom_filter.split(spark.range(20_000), F.col("id"))[1])
    assert candidate_ids >= set(range(0, 20_000, 10))
    assert len(candidate_ids) <= most_suspects


def test_join_prefilters_candidates_when_table_is_too_large_to_broadcast(spark):
    lookup_df = spark.range(0, 1000, 100).withColumn("double", F.col("id") * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_with_prefilter(
            spark.range(500), lookup_df, "id", max_broadcast_rows=0
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            joined
        ) and "LeftSemi" in get_physical_plan(joined)
        assert count_row_occurrences(joined, "id", "double") == Counter(
            (n, 2 * n) for n in range(0, 500, 100)
        )


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_excludes_documents_by_id_and_text_regardless_of_broadcast_limit(
    odd_docs, max_broadcast_rows
):
    docs = odd_docs.withColumns(
        {"doc_id": F.col("doc_id").cast("int"), "page": F.lit(1), "words": F.lit(2)}
    )
    excluded_docs = select_id_and_text(docs).where(
        "doc_id IN (1, 5, 6) OR doc_id IS NULL AND text = ''"
    )
    remaining_docs = exclude_documents(
        docs,
        excluded_docs.withColumn("text_hash", F.xxhash64("text")),
        max_broadcast_rows,
    )
    assert remaining_docs.dtypes == docs.dtypes
    expected = [
        row for row in EDGE_CASE_ROWS if row[0] not in (1, 5, 6) and row != (None, None)
    ]
    assert count_row_occurrences(remaining_docs, "doc_id", "text") == Counter(expected)
