"""Text quality scoring with weighted k-nearest neighbours (kNN) in a latent semantic space.

Each word contributes one term to each of five feature groups: the word itself, its shape, its length, and
the gaps since the word and its bigram last occurred. Shapes capture all-caps text, markup and lists, and
gaps capture repetition in any language. The space is a truncated SVD of the labelled texts' TF-IDF matrix.
The labelled vectors are bounded in number and broadcast, so scoring a corpus requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.llm.characters import (
    to_code_points,
    string_to_code_points,
    build_property_table,
)
from numeraire.llm.corpus import select_id_and_text, sample_labelled_documents
from numeraire.llm.ragged import Ragged
from numeraire.llm.tasks import Columns, filter_texts, map_texts
from numeraire.llm.words import hash_strings, split_on_whitespace, window_hashes

DEFAULT_QUALITY_THRESHOLD = 0.7

# A word's shape is the bitwise OR of its character flags.
SMALL, CAPITAL, LATER_CAPITAL, DIGIT, PAUSE, EXCLAMATION, SYMBOL = (
    1 << bit for bit in range(7)
)
WORD_TERMS = 848
SHAPE_TERMS = 128
LENGTH_TERMS = 16
GAP_TERMS = 16
TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + 2 * GAP_TERMS
# Shift half of each gap bin's weight to the next bin so that similar repeat distances give similar features.
_GAP_SMOOTHING = (
    np.eye(GAP_TERMS) + np.eye(GAP_TERMS)[[0, *range(2, GAP_TERMS), -1]]
) / 2

# Cosine similarities between texts are all close to 1, so votes are weighted by similarity to this power.
SHARPNESS = 32
TEXTS_PER_BLOCK = 128


@dataclass(frozen=True)
class QualityModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        frequencies = term_frequencies(texts)
        if not len(self.labels):
            return frequencies.any(axis=1).astype(float)
        vectors = _normalize_rows(frequencies @ self.projection)
        block_starts = range(0, len(texts), TEXTS_PER_BLOCK)
        return np.concatenate(
            [
                self.vote(vectors[start : start + TEXTS_PER_BLOCK])
                for start in block_starts
            ]
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's nearest neighbours, using exact cosine search."""
        similarities = vectors @ self.vectors.T
        kth = max(0, len(self.labels) - self.neighbours)
        top_k = np.flatnonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
        )
        query_indices, neighbour_indices = np.divmod(top_k, len(self.labels))
        weights = similarities.take(top_k).clip(0).astype(float) ** SHARPNESS
        positive, total = (
            np.bincount(query_indices, votes, len(vectors))
            for votes in (weights * self.labels[neighbour_indices], weights)
        )
        return np.divide(positive, total, out=np.zeros(len(vectors)), where=total > 0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Train on at most ``max_examples`` documents. ``labels`` has ``doc_id`` and ``label`` (1 = good, 0 = bad)."""

    def extract_features(texts: pa.Array) -> Columns:
        return [
            Ragged.of_lengths(
                term_frequencies(texts).ravel(), np.full(len(texts), TERMS)
            ).to_binary()
        ]

    sample = sample_labelled_documents(docs, labels, max_examples).where(
        F.col("text").rlike(r"\S")
    )
    examples = (
        map_texts(sample, extract_features, "terms binary").toArrow().sort_by("doc_id")
    )
    matrix = Ragged.from_binary(
        examples["terms"].combine_chunks(), np.float32
    ).values.reshape(-1, TERMS)

    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    _, eigenvectors = np.linalg.eigh((matrix.T @ matrix) * np.outer(idf, idf))
    projection = (
        idf[:, None] * eigenvectors[:, TERMS - min(dimensions, len(matrix)) :]
    ).astype(np.float32)
    return QualityModel(
        projection,
        _normalize_rows(matrix @ projection),
        examples["label"].to_numpy() == 1,
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 (bad) to 1 (good) for each row.

    Examples tied with the k-th neighbour are included in the vote. Texts with no words score 0. If the
    model has no training examples, all other texts score 1.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(
        docs, lambda texts: broadcast_model.value.scores(texts) >= threshold
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, so each feature group has unit L2 norm."""
    vocabulary, words = split_on_whitespace(texts)
    hashes = words.with_values(
        hash_strings(pc.utf8_lower(vocabulary)).take(words.values)
    )
    code_points = to_code_points(vocabulary)
    row_indices = words.owners()

    def count_terms(terms: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(
            row_indices * num_terms + terms, None, len(texts) * num_terms
        ).reshape(-1, num_terms)

    feature_groups = [
        count_terms((hashes.values % WORD_TERMS).astype(np.int64), WORD_TERMS),
        count_terms(_compute_word_shapes(code_points).take(words.values), SHAPE_TERMS),
        count_terms(
            np.minimum(code_points.lengths() // 2, LENGTH_TERMS - 1).take(words.values),
            LENGTH_TERMS,
        ),
        count_terms(_compute_repeat_gaps(hashes.values, row_indices), GAP_TERMS)
        @ _GAP_SMOOTHING,
        count_terms(
            _compute_repeat_gaps(window_hashes(hashes, 2), row_indices), GAP_TERMS
        )
        @ _GAP_SMOOTHING,
    ]
    return np.sqrt(
        np.hstack(feature_groups) / np.maximum(words.lengths(), 1)[:, None],
        dtype=np.float32,
    )


@cache
def _build_char_flags() -> np.ndarray:
    flags = np.where(build_property_table(pc.utf8_is_alpha), SMALL, SYMBOL).astype(
        np.uint8
    )
    flags[build_property_table(pc.utf8_is_upper)] = LATER_CAPITAL
    flags[build_property_table(pc.utf8_is_numeric)] = DIGIT
    flags[string_to_code_points(".,;:")] = PAUSE
    flags[string_to_code_points("!?")] = EXCLAMATION
    return flags


def _compute_word_shapes(code_points: Ragged) -> np.ndarray:
    # Pad because the vocabulary may end with an empty word, whose offset is past the last character.
    flags = np.pad(_build_char_flags().take(code_points.values), (0, 1))
    word_starts = code_points.offsets[:-1]
    flags[word_starts[flags[word_starts] == LATER_CAPITAL]] = CAPITAL
    return np.bitwise_or.reduceat(flags, word_starts)


def _compute_repeat_gaps(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(row_indices[positions]) == 0
    )
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return np.minimum(gaps, GAP_TERMS - 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
