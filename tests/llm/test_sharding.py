import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from numeraire.llm.search_tree import SearchTree
from numeraire.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    compute_balanced_capacity,
    write_shards,
)
from numeraire.locations import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_text,
)

SIZES = st.lists(st.integers(1, 12) | st.integers(1, 120), min_size=1, max_size=80)


def compute_shard_loads(
    sizes: list[int], capacity: int, max_shards: int | None = None
) -> list[int]:
    loads = defaultdict(int)
    for size, first, last, shard in best_fit_decreasing(
        sorted(Counter(sizes).items())[::-1], capacity, max_shards
    ):
        loads[shard] += size * (last - first + 1)
    return list(loads.values())


def reference_shard_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    return loads


@given(st.lists(st.integers(0, 60), max_size=200) | st.just(list(range(200))))
def test_search_tree_behaves_as_ordered_set_and_stays_balanced(numbers):
    tree, expected_keys = SearchTree(), set()
    for key in zip(numbers):
        tree.remove(key) if key in expected_keys else tree.add(key)
        expected_keys ^= {key}
        assert tree.ceiling(key) == min(
            (other for other in expected_keys if other >= key), default=None
        )
        assert tree.height <= 1.45 * math.log2(len(expected_keys) + 2)
        assert not expected_keys or tree.greatest() == max(expected_keys)


@given(sizes=SIZES, capacity=st.integers(1, 150))
def test_histogram_bin_packing_matches_per_item_packing(sizes, capacity):
    assert compute_shard_loads(sizes, capacity) == reference_shard_loads(
        sizes, capacity
    )


@given(sizes=SIZES, shard_count=st.integers(1, 9))
def test_fixed_shard_count_limits_skew_to_about_one_group(sizes, shard_count):
    distinct_sizes, counts = np.unique(sizes, return_counts=True)
    loads = compute_shard_loads(
        sizes,
        compute_balanced_capacity(distinct_sizes[::-1], counts[::-1], shard_count),
        shard_count,
    )
    loads += [0] * (shard_count - len(loads))
    assert (len(loads), sum(loads)) == (shard_count, sum(sizes))
    assert max(loads) - min(loads) <= max(sizes) + shard_count


def test_hot_key_gets_own_shard_and_other_shards_stay_balanced(spark):
    rows = [
        (
            n,
            (
                "the same text " * 9
                if n % 3 == 0
                else generate_text(n // 2, 1 + n // 2 % 40)
            ),
        )
        for n in range(3000)
    ]
    actual = assign_shards(documents(spark, rows), shard_count=8).toArrow().to_pandas()
    assert sorted(actual.doc_id) == list(range(3000))
    assert actual.groupby(actual.doc_id.map(dict(rows))).shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard").slot
    )
    hot_shard_size, *other_sizes = actual.groupby("shard")["size"].sum()
    assert (hot_shard_size, len(other_sizes)) == (1000 * (14 * 9 + 16), 7)
    assert max(other_sizes) < 1.01 * min(other_sizes)


def test_equal_size_groups_use_fewest_shards_for_capacity(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.lit("four").alias("text"), F.col("id") % 2500
    )
    assignments_df = assign_shards(
        docs.toDF("doc_id", "text", "site"), capacity=28_000, group_by="site"
    )
    assert count_row_occurrences(assignments_df, "shard") == {
        (0,): 1400,
        (1,): 1400,
        (2,): 1400,
        (3,): 800,
    }


def test_edge_case_rows_are_written_to_unique_slots(spark, odd_docs, tmp_path):
    assignments_df = materialize(assign_shards(odd_docs, shard_count=40))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert count_row_occurrences(
        assignments_df, "doc_id", "size", "text_crc32"
    ) == Counter(expected)
    write_shards(odd_docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(count_row_occurrences(written_df, "shard", "slot")) == len(
        EDGE_CASE_ROWS
    )
    assert count_row_occurrences(written_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(no_docs):
    assert not assign_shards(no_docs, shard_count=3).collect()


@pytest.mark.parametrize(
    "limits",
    [{}, {"capacity": 5, "shard_count": 5}, {"capacity": 0}, {"shard_count": -1}],
)
def test_requires_exactly_one_positive_limit(no_docs, limits):
    with pytest.raises(ValueError):
        assign_shards(no_docs, **limits)
