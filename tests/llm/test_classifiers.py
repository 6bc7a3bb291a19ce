"""Tests for the quality, toxicity and language classifiers. All languages, spam and insults are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from numeraire.frames import literal_rows
from numeraire.llm.corpus import sample_labelled_documents
from numeraire.llm.gru import PADDING, BidirectionalGru
from numeraire.llm.language import (
    find_language_spans,
    identify_languages,
    train_language_model,
)
from numeraire.llm.quality import (
    SHARPNESS,
    QualityModel,
    score_quality,
    term_frequencies,
    train_quality_model,
)
from numeraire.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_text,
    to_string_array,
    add_clashing_columns,
)
from tests.support import get_physical_plan

OTHER_SYLLABLES = "ab ek id ol um än ep ir os ut".split()
EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def make_labeled_examples(spark, rows, label_ddl="label int"):
    return literal_rows(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        f"doc_id bigint, text string, {label_ddl}",
    )


def scores_by_id(scores) -> dict:
    rows = scores.collect()
    assert Counter(row.doc_id for row in rows) == EDGE_CASE_ID_COUNTS
    assert all(0 <= row.score <= 1 for row in rows)
    assert "Exchange" not in get_physical_plan(scores)
    return {row.doc_id: row.score for row in rows}


@pytest.fixture(scope="module")
def quality_model(spark):
    clean_rows = [(generate_text(n, 10 + 9 * n), 1) for n in range(60)]
    all_caps_rows = [
        (generate_text(n, 80).upper().replace(" ", "!! "), 0) for n in range(10)
    ]
    repetitive_rows = [(f"{generate_text(n, 2)} " * 50, 0) for n in range(10)]
    labelled_docs = make_labeled_examples(
        spark,
        [
            *clean_rows,
            *all_caps_rows,
            *repetitive_rows,
            (None, 1),
            ("unlabelled", None),
        ],
    )
    return train_quality_model(add_clashing_columns(labelled_docs), labelled_docs)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = ["snorgleface", "blathermuck"]
    toxic_rows = [
        (
            f"{generate_text(n, 40)} {insults[n % 2]} {generate_text(-n, 20)} {insults[n % 2]}",
            1,
        )
        for n in range(200, 240)
    ]
    labelled_docs = make_labeled_examples(
        spark,
        [
            *toxic_rows,
            *((generate_text(n, 5 + n), 0) for n in range(200)),
            (None, 0),
            ("unlabelled", None),
        ],
    )
    return train_toxicity_model(add_clashing_columns(labelled_docs), labelled_docs)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(generate_text(n, 40), "aa") for n in range(90)] + [
        (generate_text(n, 40, OTHER_SYLLABLES), "bb") for n in range(9)
    ]
    rows += [(None, "cc"), ("12", "cc"), ("x", None)]
    return train_language_model(
        make_labeled_examples(spark, rows, "lang string"), updates=60
    )


def test_balanced_sample_respects_size_limit_and_favours_rare_labels(spark):
    docs = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text")
    )
    labels = docs.select("doc_id", (F.col("doc_id") < 30).alias("label"))
    label_counts = count_row_occurrences(
        sample_labelled_documents(
            docs.union(docs), labels.union(labels), 40, balanced=True
        ),
        "label",
    )
    assert label_counts.total() == 40
    assert min(label_counts[True,], label_counts[False,]) >= 12


def test_knn_votes_match_brute_force_cosine_ranking():
    rng = np.random.default_rng(0)
    vectors = rng.random((300, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = QualityModel(np.empty(0), vectors[50:], rng.random(250) < 0.5, neighbours=7)
    for vector, vote in zip(vectors[:50], model.vote(vectors[:50])):
        similarities, labels = np.array(
            sorted(zip(model.vectors @ vector, model.labels))[-7:]
        ).T
        assert vote == pytest.approx(
            np.average(labels, weights=similarities**SHARPNESS)
        )


def test_knn_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.empty(0), np.ones((4, 1)), np.array([True, False, True, True]), neighbours=1
    )
    assert model.vote(np.ones((1, 1))) == [0.75]


def test_unseen_spam_scores_low_even_with_clean_prefix(quality_model):
    spam_texts = [
        generate_text(99, 60).upper().replace(" ", "!! "),
        "buy now " * 80,
        generate_text(98, 300) + " spam" * 20_000,
    ]
    assert quality_model.scores(to_string_array(spam_texts)).max() < 0.3
    assert (
        quality_model.scores(
            to_string_array(generate_text(n, n) for n in range(100, 120))
        ).min()
        > 0.9
    )


def test_quality_scoring_handles_edge_cases(odd_docs, no_docs, quality_model):
    scores = scores_by_id(score_quality(odd_docs, quality_model))
    assert scores[1] == scores[2] == scores[3] == 0
    assert scores[6] == pytest.approx(scores[7]) == pytest.approx(1)
    assert not score_quality(no_docs, quality_model).collect()


def test_unseen_misspellings_of_an_insult_are_toxic(toxicity_model):
    for word in ("SNORGLEFACES", "sn0rgleface", "blatherrmuck"):
        assert (
            toxicity_model.scores(
                to_string_array([f"{generate_text(500, 20)} {word}, {word}!"])
            )
            > 0.5
        )
    assert (
        toxicity_model.scores(
            to_string_array(generate_text(n, n - 299) for n in range(300, 400))
        ).max()
        < 0.3
    )


def test_toxicity_score_is_independent_of_insult_position_in_long_text(toxicity_model):
    clean_text = generate_text(7, 50_000)
    insults = " snorgleface " * 2000
    prefix_score, suffix_score = toxicity_model.scores(
        to_string_array([insults + clean_text, clean_text + insults])
    )
    assert prefix_score == suffix_score > 0.5


def test_toxicity_scoring_handles_edge_cases(odd_docs, no_docs, toxicity_model):
    scores = scores_by_id(score_toxicity(odd_docs, toxicity_model))
    assert scores[1] == scores[2] == scores[3]
    assert max(scores.values()) < 0.3
    assert not score_toxicity(no_docs, toxicity_model).collect()


@given(
    texts=st.lists(
        st.text("aB é!\n", max_size=6) | st.text() | st.just("snorgle "),
        min_size=1,
        max_size=5,
    )
)
def test_batched_results_match_single_text_results(
    toxicity_model, language_model, texts
):
    for transform in (
        term_frequencies,
        toxicity_model.scores,
        lambda batch: language_model.pool(batch)[0],
    ):
        unbatched = np.concatenate(
            [transform(to_string_array([text])) for text in texts]
        )
        assert np.allclose(transform(to_string_array(texts)), unbatched, atol=1e-5)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGru(
        *(param.astype(float) for param in BidirectionalGru.random(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PADDING, PADDING]]).T
    labels = np.array([0, 1])
    for param, gradient in zip(network, network.gradients(windows, labels)[1]):
        perturbation = rng.normal(0, 1e-6, param.shape)
        param += perturbation
        loss_plus = network.gradients(windows, labels)[0]
        param -= 2 * perturbation
        loss_minus = network.gradients(windows, labels)[0]
        param += perturbation
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_byte_prediction_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGru.random(4, 3, np.random.default_rng(0))
    middle_probs = network.probabilities(np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T)[
        1
    ].T
    assert not np.allclose(middle_probs[0], middle_probs[1]) and not np.allclose(
        middle_probs[0], middle_probs[2]
    )
    assert np.allclose(
        network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)[1, :, 0],
        middle_probs[0],
    )


def test_mixed_language_predictions_are_pooled_over_all_bytes(language_model):
    mixed_text = (
        f"{generate_text(500, 5000)} {generate_text(501, 15_000, OTHER_SYLLABLES)}"
    )
    assert language_model.languages == ["aa", "bb"]
    for pooled in language_model.pool(to_string_array([mixed_text])):
        assert pooled[0] == pytest.approx([0.25, 0.75], abs=0.03)


def test_spans_mark_language_boundaries(spark, language_model):
    segments = [
        (generate_text(500, 400), "aa"),
        (generate_text(501, 300, OTHER_SYLLABLES), "bb"),
        (generate_text(502, 200), "aa"),
    ]
    docs = documents(spark, [(1, "".join(text for text, _ in segments)), (2, "12 + 3")])
    mixed_spans, non_alphabetic_spans = (
        row.spans for row in find_language_spans(docs, language_model).collect()
    )
    predicted_langs = np.concatenate(
        [[span.lang] * span.length for span in mixed_spans]
    )
    assert (
        predicted_langs
        == np.concatenate([[lang] * len(text.encode()) for text, lang in segments])
    ).mean() > 0.95
    assert non_alphabetic_spans == [(0, 6, "und")]


def test_spans_cover_edge_case_texts_without_gaps_or_split_characters(
    odd_docs, no_docs, language_model
):
    texts = [(row.text or "").encode() for row in odd_docs.select("text").collect()]
    for text, row in zip(
        texts, find_language_spans(odd_docs, language_model).collect(), strict=True
    ):
        assert (
            "".join(
                text[span.start : span.start + span.length].decode()
                for span in row.spans
            )
            == text.decode()
        )
        assert all(span.length > 0 for span in row.spans)
    assert not find_language_spans(no_docs, language_model).collect()


def test_language_identification_handles_edge_cases(odd_docs, no_docs, language_model):
    predictions = identify_languages(odd_docs, language_model)
    scores = scores_by_id(predictions)
    languages = {row.doc_id: row.lang_pred for row in predictions.collect()}
    assert [languages[doc_id] for doc_id in (1, 2, 3, 5, 6, 7)] == ["und"] * 3 + [
        "aa"
    ] * 3
    assert scores[1] == scores[3] == 0
    assert not identify_languages(no_docs, language_model).collect()


def test_models_handle_empty_training_set(odd_docs, no_docs):
    empty_labels = no_docs.select("doc_id", F.lit(1).alias("label"))
    assert train_quality_model(no_docs, empty_labels).scores(
        to_string_array(["", "text"])
    ).tolist() == [0, 1]
    assert (
        train_toxicity_model(no_docs, empty_labels)
        .scores(to_string_array(["", "text"]))
        .max()
        < 0.01
    )
    assert set(
        count_row_occurrences(
            identify_languages(odd_docs, train_language_model(odd_docs)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
