import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from numeraire.frames import literal_rows
from numeraire.llm import hyperminhash, near_duplicates
from numeraire.llm.components import connected_components
from numeraire.llm.near_duplicates import find_near_duplicates
from numeraire.llm.ragged import Ragged
from numeraire.llm.shingles import SimilarityConfig, build_shingle_sets
from tests.llm.samples import (
    LONG_TEXT,
    count_row_occurrences,
    documents,
    generate_text,
    to_string_array,
)


def reference_shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_sketch_pairs(
    num_shared: int, num_unique: int, num_pairs: int
) -> list[np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    sides = hashes[:, : num_shared + num_unique], hashes[:, num_unique:]
    return [
        hyperminhash.compute_sketches(
            Ragged.of_lengths(
                np.sort(side).ravel(), [num_shared + num_unique] * num_pairs
            )
        )
        for side in sides
    ]


@given(
    texts=st.lists(st.text("aAbÉé \n\x0b\xa0", max_size=20), max_size=5),
    width=st.sampled_from([1, 3, 5]),
)
def test_hashed_shingle_sets_preserve_sizes_and_intersections(texts, width):
    shingle_sets = build_shingle_sets(to_string_array(texts), width)
    expected = [reference_shingles(text, width) for text in texts]
    assert shingle_sets.lengths().tolist() == list(map(len, expected))
    for left, right in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(shingle_sets[left], shingle_sets[right])) == len(
            expected[left] & expected[right]
        )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000101" + "0001" + "1011001110" + "1" * 42, 2)
    [registers] = hyperminhash.compute_sketches(
        Ragged.of_lengths(np.array([min_hash, min_hash + 2**55], np.uint64), [2])
    )
    assert registers[5] == 3 << 10 | 0b1011001110
    assert set(np.delete(registers, 5)) == {registers[5] | hyperminhash.DENSIFIED_FLAG}


@pytest.mark.parametrize("scale", [1, 5, 100])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(scale):
    config = SimilarityConfig.at_least(0.85)
    set_sizes = np.full(2000, 37 * scale)
    left, right = make_sketch_pairs(34 * scale, 3 * scale, 2000)
    estimates = hyperminhash.estimate_jaccard(left, right, set_sizes, set_sizes)
    assert estimates.mean() == pytest.approx(0.85, abs=0.003)
    assert estimates.min() >= config.lowest_estimate
    band_matches = (left == right)[:, : config.bands * config.band_width].reshape(
        2000, config.bands, -1
    )
    assert band_matches.all(axis=2).any(axis=1).all()


def test_jaccard_estimate_corrects_for_random_register_collisions():
    (left, right), set_sizes = make_sketch_pairs(0, 600, 8000), np.full(8000, 600)
    mean_collisions = (
        ((left == right) & (left < hyperminhash.DENSIFIED_FLAG)).sum(axis=1).mean()
    )
    assert hyperminhash.expected_collisions(600, 600) == pytest.approx(
        mean_collisions, rel=0.15
    )
    assert (
        abs(hyperminhash.estimate_jaccard(left, right, set_sizes, set_sizes).mean())
        < 0.2 * mean_collisions / hyperminhash.BUCKETS
    )


def test_near_duplicate_block_yields_spanning_tree_instead_of_all_pairs():
    shingle_sets = build_shingle_sets(
        to_string_array(
            apply_random_edits(generate_text(0, 300), seed, 1) for seed in range(200)
        ),
        3,
    )
    edges = list(
        SimilarityConfig.at_least(0.85).spanning_links(
            shingle_sets,
            hyperminhash.compute_sketches(shingle_sets),
            np.arange(200),
            0,
            200,
        )
    )
    assert len(edges) == 199
    assert set(reference_connected_components(range(200), edges).values()) == {0}


def test_connected_components_contracts_paths_and_stars_over_multiple_rounds(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 400)]
        + [(-1, 900), (900, -1), (7, 7)]
    )
    components_df = connected_components(
        literal_rows(spark, edges, "left bigint, right bigint"), edges_per_task=15
    )
    assert count_row_occurrences(components_df, "node", "component") == Counter(
        reference_connected_components(set(sum(edges, ())), edges).items()
    )


@pytest.mark.parametrize("block_members", [2000, 7])
def test_groups_match_brute_force_comparison(spark, block_members):
    texts = [
        apply_random_edits(generate_text(seed % 3, 150), seed, seed % 8)
        for seed in range(150)
    ]
    texts += [
        apply_random_edits(text, 1000 + seed, 1) for seed, text in enumerate(texts[:60])
    ]
    texts.append(generate_text(9, 100))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    words = [f"w{n}" for n in range(22)]
    # The prefix shares 17 of 20 shingles (exactly at the threshold); the suffix shares 16 of 20 (below it).
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "Two Words",
        "two\nwords",
        "two",
    ]
    texts_by_id = dict(zip(random.Random(0).sample(range(1000), len(texts)), texts))

    shingle_sets = {
        doc_id: reference_shingles(text, 3) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in reference_connected_components(
            shingle_sets, edges
        ).items()
    ]
    groups_df = find_near_duplicates(
        documents(spark, texts_by_id.items()), 3, 0.85, block_members
    )
    assert count_row_occurrences(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(expected)


def test_templated_pages_and_large_clusters_without_center_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    templated_pages = [
        f"{generate_text(0, 100)} {generate_text(seed, 22)}" for seed in range(1, 1200)
    ]
    edited_copies = [
        apply_random_edits(generate_text(-5000, 200), seed, 3) for seed in range(1200)
    ]
    original_block_pairs = near_duplicates._block_pairs
    row_counts = []

    def spy_block_pairs(planned_df):
        row_counts.append(original_block_pairs(planned_df).count())
        return original_block_pairs(planned_df)

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    docs = documents(
        spark,
        enumerate([*templated_pages, f"{templated_pages[500]} more", *edited_copies]),
    )
    component_ids = dict(
        find_near_duplicates(docs, 3, 0.85, block_members=25)
        .select("doc_id", "component_id")
        .collect()
    )
    assert [component_ids[doc_id] for doc_id in range(1200)] == [*range(1199), 500]
    assert {component_ids[doc_id] for doc_id in range(1200, 2400)} == {1200}
    assert row_counts[0] < 10 * len(component_ids)


def test_handles_edge_case_rows(spark, odd_docs):
    extra_rows = [
        (9, f"{LONG_TEXT} and more"),
        (10, LONG_TEXT[:1_000_000]),
        (11, generate_text(7, 99)),
        (11, generate_text(7, 100)),
    ]
    groups_df = find_near_duplicates(
        odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    )
    retained_rows = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 6, 6, None, None, -8, 10, 11, 11)
    ]
    assert count_row_occurrences(
        groups_df, "doc_id", "component_id", "kept"
    ) == Counter([*retained_rows, (7, 6, False), (9, 5, False)])


def test_empty_input_returns_no_rows(no_docs):
    assert not find_near_duplicates(no_docs).collect()
