"""Tests that ranks and value runs are exact regardless of how large groups are split into blocks."""

import random
from bisect import bisect_left
from itertools import groupby

import pytest

from numeraire.frames import literal_rows
from numeraire.operators import ordered
from numeraire.operators.ordered import rank_within, find_value_runs
from tests.support import collect_sorted_rows

GROUP_SIZES = {"hot": 1500, "warm": 200, "pair": 2, "single": 1}
BLOCK_SIZES = [1, 2, 40, 10_000]


@pytest.fixture(autouse=True)
def cut_small_groups(monkeypatch):
    """Force group splitting on any core count, and cap the splits so the smallest block size must increase."""
    monkeypatch.setattr(ordered, "ALWAYS_LARGE", ordered.MIN_CUTS)
    monkeypatch.setattr(ordered, "MAX_CUTS", 1200)


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
def test_ranks_match_sorted_list_reference(spark, rows_per_block):
    rng, rows, expected = random.Random(1), [], []
    for group, size in GROUP_SIZES.items():
        values = [
            rng.choice([5.0, 0.0, -0.0, float(rng.randrange(30)), rng.gauss(0, 9)])
            for _ in range(size)
        ]
        sorted_values = sorted(values)
        rows += [(group, index, value) for index, value in enumerate(values)]
        expected += [
            (group, index, bisect_left(sorted_values, value) + 1, size)
            for index, value in enumerate(values)
        ]

    df = literal_rows(spark, rows, "name string, number int, value double").repartition(
        3
    )
    ranked_df = rank_within(df, ["name"], "value", ["number"], rows_per_block)
    assert collect_sorted_rows(
        ranked_df, "name", "number", "rank", "group_size"
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
def test_value_runs_match_single_pass_reference(spark, rows_per_block):
    rng, rows, expected = random.Random(2), [], []
    for group, size in GROUP_SIZES.items():
        segments = (
            [rng.choice([None, 1.0, 2.0])] * rng.choice([1, 1, 2, 5, 150])
            for _ in range(size)
        )
        values = [value for segment in segments for value in segment][:size]
        rows += [
            (group, *divmod(index, 7), value) for index, value in enumerate(values)
        ]
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            next_start = divmod(end, 7) if end < size else None
            expected.append(
                (group, run_no, value, end - start, divmod(start, 7), next_start)
            )
            start = end

    df = literal_rows(
        spark,
        rng.sample(rows, len(rows)),
        "name string, week int, day int, value double",
    )
    runs_df = find_value_runs(
        df.repartition(3), ["name"], ["week", "day"], "value", rows_per_block
    )
    assert sorted(map(tuple, runs_df.collect())) == sorted(expected)
