"""Score text toxicity with character n-gram embeddings and a linear softmax classifier.

A word's embedding is the sum of its n-gram embeddings, so an unseen misspelling still shares most of its
features with the intended word. A text's embedding is the mean over its words. The embeddings and the
softmax layer are trained jointly.

Only n-grams that are significantly more common in toxic texts get an embedding; the rest are treated as zero.
Feature selection and counting run in Spark, and only the sparse counts are collected for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.llm.characters import to_code_points
from numeraire.llm.corpus import select_id_and_text, sample_labelled_documents
from numeraire.llm.learning import Adam, softmax
from numeraire.llm.ragged import Ragged
from numeraire.llm.tasks import Columns, map_batches, map_texts, slice_batches
from numeraire.llm.words import GOLDEN_RATIO, split_normalized_words
from numeraire.locations import materialize, get_shared_scratch_dir

DEFAULT_TOXICITY_THRESHOLD = 0.3

SHORTEST_GRAM, LONGEST_GRAM = 3, 8
# Added to each text's word count so that one spurious n-gram cannot dominate the score of a very short text.
SMOOTHING_WORDS = 100
# Frequencies are expressed per hundred words, which keeps the weights near 1.
FREQUENCY_SCALE = 100
LEARNING_RATE, WEIGHT_DECAY = 0.05, 0.01
# Critical value of the likelihood-ratio statistic at a significance level of about 0.01.
MIN_EVIDENCE = 6.63
# Cap on an n-gram's count per text. Repeats matter: abusive terms recur within a text, incidental words rarely do.
TRIALS_PER_TEXT = 4


class NgramBags(NamedTuple):
    """Sparse bag-of-n-grams features: each text's in-vocabulary n-gram ids and their frequencies per hundred words."""

    grams: Ragged
    rates: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean word vector, given one vector per n-gram."""
        return self._product(
            vectors, self.grams.values, self.grams.owners(), len(self.grams)
        )

    def spread(self, vectors: np.ndarray, num_ngrams: int) -> np.ndarray:
        """Backpropagate per-text gradients to the n-grams (the transpose of :meth:`average`)."""
        return self._product(
            vectors, self.grams.owners(), self.grams.values, num_ngrams
        )

    def _product(
        self,
        vectors: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        num_targets: int,
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(targets, col.take(sources) * self.rates, num_targets)
                for col in vectors.T
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    grams: pd.Index
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        vectors = build_ngram_bags(texts, self.grams).average(self.embeddings)
        return softmax(vectors @ self.weights + self.bias, axis=1)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_ngrams: int = 4096,
    embedding_dim: int = 8,
    epochs: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents. ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 non-toxic)."""
    with get_shared_scratch_dir(docs.sparkSession).temporary_child(
        "examples"
    ) as scratch_dir:
        sample = sample_labelled_documents(docs, labels, max_examples).withColumn(
            "label", F.col("label") == 1
        )
        sample = materialize(sample, scratch_dir)
        ngram_stats = _select_toxic_ngrams(sample, max_ngrams)
        ngram_index = pd.Index(ngram_stats["gram"].to_numpy().view(np.uint64))

        def extract_features(texts: pa.Array) -> Columns:
            ngram_ids, rates = build_ngram_bags(texts, ngram_index)
            return (
                ngram_ids.to_lists(),
                ngram_ids.with_values(rates.astype(np.float32)).to_lists(),
            )

        examples = (
            map_texts(sample, extract_features, "grams array<int>, rates array<float>")
            .toArrow()
            .sort_by("doc_id")
        )

    ngram_ids, rates = (
        Ragged.from_lists(examples[name].combine_chunks())
        for name in ("grams", "rates")
    )
    # N-grams that are more significant and rarer in non-toxic texts get a higher effective learning rate.
    # This prevents overfitting to incidental words on small training sets.
    llr_scores = ngram_stats["evidence"].to_numpy()
    lr_scales = ngram_stats["precision"].to_numpy() ** 2 * np.sqrt(
        llr_scores / llr_scores.max(initial=1)
    )
    weights = np.random.default_rng(seed).normal(0, 0.3, (embedding_dim, 2))
    is_toxic = examples["label"].to_numpy()
    return ToxicityModel(
        ngram_index,
        *_run_gradient_descent(
            NgramBags(ngram_ids, rates.values),
            is_toxic,
            lr_scales[:, None],
            weights,
            epochs,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    An empty text scores the same as one with no known n-grams. A model trained without toxic examples scores near 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
    )


def hash_char_ngrams(vocabulary: pa.Array) -> Ragged:
    """Return the character n-gram hashes of each word, after adding start and end boundary markers."""
    code_points = to_code_points(
        pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    )
    num_chars = len(code_points.values)
    padded = np.pad(code_points.values, (0, LONGEST_GRAM))
    hashes = np.empty((num_chars, LONGEST_GRAM), np.uint64)
    prefix_hashes = np.zeros(num_chars, np.uint64)
    for offset in range(LONGEST_GRAM):
        hashes[:, offset] = prefix_hashes = (
            prefix_hashes + padded[offset : offset + num_chars]
        ) * GOLDEN_RATIO
    widths = np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1)
    ngram_counts = (code_points.lengths()[:, None] - widths + 1).clip(0).sum(axis=1)
    return Ragged.of_lengths(
        hashes[:, SHORTEST_GRAM - 1 :][widths <= code_points.remaining()[:, None]],
        ngram_counts,
    )


def build_ngram_bags(texts: pa.Array, ngram_index: pd.Index) -> NgramBags:
    vocabulary, words = split_normalized_words(texts)
    ngrams = hash_char_ngrams(vocabulary)
    ngram_ids = ngram_index.get_indexer(ngrams.values)
    unique_ids, counts = _value_counts_per_row(
        words.expand(ngrams.with_values(ngram_ids).where(ngram_ids >= 0))
    )
    return NgramBags(
        unique_ids,
        counts
        * FREQUENCY_SCALE
        / np.repeat(words.lengths() + SMOOTHING_WORDS, unique_ids.lengths()),
    )


def _select_toxic_ngrams(sample: DataFrame, max_ngrams: int) -> pa.Table:
    """Select the top toxic n-grams by likelihood ratio (``evidence``), with their toxic fraction (``precision``)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            vocabulary, words = split_normalized_words(batch["text"])
            ngrams = hash_char_ngrams(vocabulary)
            ngram_ids, hashes = pd.factorize(ngrams.values)
            unique_ids, counts = _value_counts_per_row(
                words.expand(ngrams.with_values(ngram_ids))
            )
            capped_counts = np.minimum(counts, TRIALS_PER_TEXT)
            toxic_counts = (
                capped_counts
                * batch["label"].to_numpy(zero_copy_only=False)[unique_ids.owners()]
            )
            yield hashes.view(np.int64), *(
                np.bincount(unique_ids.values, weights, len(hashes))
                for weights in (capped_counts, toxic_counts)
            )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(k > 0, k * F.log(k / trials)).otherwise(0)
            for k in (successes, trials - successes)
        )

    trials, toxic_trials = (
        F.lit(n * TRIALS_PER_TEXT)
        for n in sample.agg(F.count("*"), F.count_if("label")).first()
    )
    total_count = F.sum("uses")
    toxic_count = F.sum("toxic_uses")
    alternative_ll = log_likelihood(toxic_count, total_count) + log_likelihood(
        toxic_trials - toxic_count, trials - total_count
    )
    return (
        map_batches(sample, count_ngrams, "gram bigint, uses int, toxic_uses int")
        .groupBy("gram")
        .agg(
            (2 * (alternative_ll - log_likelihood(toxic_trials, trials))).alias(
                "evidence"
            ),
            (toxic_count / total_count).alias("precision"),
        )
        .where(
            (F.col("evidence") >= MIN_EVIDENCE)
            & (F.col("precision") * trials > toxic_trials)
        )
        .orderBy(F.desc("evidence"), "gram")
        .limit(max_ngrams)
        .toArrow()
    )


def _run_gradient_descent(
    bags: NgramBags,
    is_toxic: np.ndarray,
    lr_scales: np.ndarray,
    weights: np.ndarray,
    epochs: int,
) -> list[np.ndarray]:
    """Jointly fit the embeddings, weights and bias to minimise cross-entropy.

    The output layer is linear, so it is applied to the small embedding table before averaging rather than after.
    """
    one_hot_labels = np.stack([~is_toxic, is_toxic], axis=1)
    raw_embeddings = np.zeros((len(lr_scales), len(weights)))
    bias = np.log(one_hot_labels.sum(axis=0) + [1, 1e-3])
    optimiser = Adam([raw_embeddings, weights, bias])
    for epoch in range(epochs):
        embeddings = raw_embeddings * lr_scales
        errors = (
            softmax(bags.average(embeddings @ weights) + bias, axis=1) - one_hot_labels
        )
        ngram_gradients = bags.spread(errors, len(lr_scales))
        gradients = [
            lr_scales * (ngram_gradients @ weights.T) + WEIGHT_DECAY * raw_embeddings,
            embeddings.T @ ngram_gradients + WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        ]
        optimiser.step(gradients, LEARNING_RATE * (1 - epoch / epochs))
    return [raw_embeddings * lr_scales, weights, bias]


def _value_counts_per_row(ids: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct ids in each row and their counts within that row."""
    keys, counts = np.unique(ids.owners() << 32 | ids.values, return_counts=True)
    return (
        Ragged(keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(ids) + 1) << 32)),
        counts,
    )
