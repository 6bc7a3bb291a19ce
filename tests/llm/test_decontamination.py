from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from numeraire.frames import literal_rows
from numeraire.llm.decontamination import find_leaks, flag_contaminated
from numeraire.llm.tiling import greedy_string_tiling
from numeraire.llm.words import mix64
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_text,
    add_clashing_columns,
)

# A synthetic 20-word benchmark item.
BENCHMARK_ITEM_WORDS = [f"q{n}" for n in range(20)]


def make_benchmark(spark, rows):
    items = add_clashing_columns(literal_rows(spark, rows, "id bigint, text string"))
    return items.withColumn("item_id", items["id"])


def find_tiles_brute_force(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        text[text_start : text_start + length],
                    ) = ["used"] * length, [None] * length
                    tiles.append((item_start, text_start, length))
    return tiles


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 2), min_size=4),
    st.lists(st.integers(0, 2), min_size=8),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(item, text, min_length):
    hashes = (mix64(np.array(words, np.uint64) + 1) for words in (item, text))
    assert greedy_string_tiling(
        *hashes, min_length, np.arange(len(text))
    ) == find_tiles_brute_force(item, text, min_length)


def test_word_repeated_a_million_times_yields_single_tile():
    word_hashes = np.full(10**6, 12345, np.uint64)
    assert greedy_string_tiling(
        word_hashes[:500], word_hashes, 4, np.arange(10**6)
    ) == [(0, 0, 500)]


@pytest.mark.parametrize("max_index_bytes", [10**6, 100])
def test_detects_reordered_and_partial_items_and_ignores_incidental_overlap(
    spark, max_index_bytes
):
    words_by_doc_id = {
        1: ["before", *BENCHMARK_ITEM_WORDS, "after"],
        2: [
            *BENCHMARK_ITEM_WORDS[15:],
            "so",
            *BENCHMARK_ITEM_WORDS[7:15],
            "and",
            *BENCHMARK_ITEM_WORDS[:7],
        ],
        3: ["-".join(BENCHMARK_ITEM_WORDS).upper() + "!"],
        4: BENCHMARK_ITEM_WORDS[:10],
        5: BENCHMARK_ITEM_WORDS[:9] * 5,
        6: BENCHMARK_ITEM_WORDS[::-1],
        7: [*BENCHMARK_ITEM_WORDS[:6], "changed", *BENCHMARK_ITEM_WORDS[7:]],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()]
    )
    items = make_benchmark(
        spark, [(30, " ".join(BENCHMARK_ITEM_WORDS)), (31, generate_text(5, 20))]
    )
    leaks = find_leaks(docs, items, max_index_bytes=max_index_bytes).collect()
    assert sorted(
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in leaks
    ) == [
        (1, 30, 1.0, [(0, 1, 20)]),
        (2, 30, 1.0, [(0, 15, 7), (7, 6, 8), (15, 0, 5)]),
        (3, 30, 1.0, [(0, 0, 20)]),
        (4, 30, 0.5, [(0, 0, 10)]),
        (7, 30, 0.95, [(0, 0, 6), (7, 7, 13)]),
    ]


def test_detects_item_without_whitespace_even_when_reordered(spark):
    # A synthetic arithmetic word problem and unrelated small talk, both in Chinese.
    premise = "小明有五个苹果吃了两个"
    question = "请问他还剩下几个"
    texts = [
        f"题目{premise}{question}答案",
        f"{question}已知{premise}",
        "今天天气很好小明有五本书",
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark(spark, [(1, f"{premise}，{question}？")]),
    )
    assert sorted(
        (row.doc_id, row.coverage, list(map(tuple, row.tiles)))
        for row in leaks.collect()
    ) == [
        (0, 1.0, [(0, 2, 19)]),
        (1, 1.0, [(0, 10, 11), (11, 0, 8)]),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    long_text_suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, long_text_suffix),
        (3, generate_text(2, 40)),
        (2, generate_text(2, 40)),
        (2, generate_text(2, 40)),
        (None, generate_text(3, 40)),
    ]
    flags = flag_contaminated(
        odd_docs, make_benchmark(spark, [*items, (4, None), (5, ""), (6, "one")])
    )
    contaminated_rows = [
        (5, True, 1),
        (6, True, 2),
        (6, True, 2),
        (7, True, 2),
        (None, True, None),
    ]
    clean_rows = [(doc_id, False, None) for doc_id in (1, 2, 3, 4, None, -8)]
    assert count_row_occurrences(flags, "doc_id", "contaminated", "item_id") == Counter(
        contaminated_rows + clean_rows
    )


def test_empty_benchmark_flags_nothing_and_empty_input_returns_no_rows(
    spark, odd_docs, no_docs
):
    assert count_row_occurrences(
        flag_contaminated(odd_docs, make_benchmark(spark, [])), "contaminated"
    ) == {(False,): len(EDGE_CASE_ROWS)}
    assert not flag_contaminated(
        no_docs, make_benchmark(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    ).collect()
