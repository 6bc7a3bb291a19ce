import hashlib
import re
from collections import Counter

import pytest

from numeraire.llm.bloom import MAX_FILTER_BYTES
from numeraire.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, count_row_occurrences, documents
from tests.support import get_physical_plan, collect_sorted_rows, settings


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 8])
def test_keeps_longest_text_by_code_points_and_breaks_ties_by_smallest_id(
    spark, max_filter_bytes
):
    docs = documents(
        spark, [(1, "aé"), (3, "a\x0bé"), (2, "aé\r"), (4, "a\xa0é"), (5, "Aé")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicate_groups = find_exact_duplicates(docs, max_filter_bytes)
        actual = collect_sorted_rows(duplicate_groups)
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert [row[:4] for row in actual] == expected
    assert actual[2][4] == hashlib.sha256("aé".encode()).hexdigest()
    assert "Broadcast" in get_physical_plan(duplicate_groups)
    assert not re.findall(
        "Python|Arrow|Pandas|RDD", get_physical_plan(duplicate_groups)
    )


def test_deduplicates_correctly_with_saturated_bloom_filter(spark):
    docs = documents(spark, [(n, f"text {n % 700}") for n in range(1000)])
    assert count_row_occurrences(
        drop_exact_duplicates(docs, max_filter_bytes=8), "doc_id"
    ) == Counter((n,) for n in range(700))


def test_duplicate_detection_handles_edge_cases(odd_docs):
    blank_rows = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    duplicate_rows = [(6, 6, 3, True), (6, 6, 3, True), (7, 6, 3, False)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (4, 5, -8, None)]
    actual = count_row_occurrences(
        find_exact_duplicates(odd_docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual == Counter(blank_rows + duplicate_rows + unique_rows)


def test_deduplication_preserves_schema_and_keeps_one_copy_of_identical_rows(odd_docs):
    deduplicated_docs = drop_exact_duplicates(odd_docs)
    assert deduplicated_docs.dtypes == odd_docs.dtypes
    assert count_row_occurrences(deduplicated_docs, "doc_id", "text") == Counter(
        {row for row in EDGE_CASE_ROWS if row[1] and row[0] != 7}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert not find_exact_duplicates(no_docs).collect()
