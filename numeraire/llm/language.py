"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-size windows, so thousands can be batched regardless of text length.
The network classifies every byte, and document probabilities are mean-pooled over all of a document's bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.llm.corpus import select_id_and_text, sample_labelled_documents
from numeraire.llm.gru import PADDING, BidirectionalGru
from numeraire.llm.learning import Adam
from numeraire.llm.ragged import Ragged, lengths_to_offsets
from numeraire.llm.tasks import Columns, map_texts

UNDETERMINED = "und"
LETTER = r"\p{L}"

WINDOW_BYTES = 96
WINDOWS_PER_EXAMPLE = 4
WINDOWS_PER_UPDATE = 64
# Sized so that the arrays for one time step fit in the CPU cache.
WINDOWS_PER_PASS = 512
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: BidirectionalGru

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text and language, the mean byte probability and the fraction of bytes with that label."""
        text_bytes = Ragged.from_binary(texts)
        windows, text_indices = _split_into_windows(text_bytes)
        sums = np.zeros((len(texts), 2, len(self.languages)))
        for start in range(0, len(text_indices), WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            probs = self.network.probabilities(windows[:, batch])
            is_predicted = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
            np.add.at(
                sums,
                text_indices[batch],
                np.stack([probs.sum(axis=0).T, is_predicted.sum(axis=0).T], axis=1),
            )
        sums /= np.maximum(sums.sum(axis=2, keepdims=True), 1)
        return sums[:, 0], sums[:, 1]

    def label(self, text_bytes: Ragged) -> Ragged:
        """Return the most likely language for each byte of each text, as an index into ``languages``."""
        windows, _ = _split_into_windows(text_bytes)
        predictions = np.empty(windows.shape, np.int16)
        for start in range(0, windows.shape[1], WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            predictions[:, batch] = self.network.probabilities(
                windows[:, batch]
            ).argmax(axis=1)
        return text_bytes.with_values(predictions.T[windows.T != PADDING])


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 16,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a roughly class-balanced sample of at most ``max_examples`` documents.

    Rows with no id, no language or no letters are ignored. If no rows remain, the model always predicts ``und``.
    Training on many languages requires a larger ``hidden_size`` and more ``updates`` than the defaults.
    """
    sample = sample_labelled_documents(
        docs,
        docs.select("doc_id", F.col("lang").alias("label")),
        max_examples,
        balanced=True,
    )
    text_bytes = F.col("text").cast("binary")
    max_start = F.greatest(F.length(text_bytes) - WINDOW_BYTES, F.lit(0))
    start = F.pmod(F.xxhash64("text", "draw"), max_start + 1).cast("int")
    examples = (
        sample.where(F.col("text").rlike(LETTER))
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_EXAMPLE))))
        .select(
            F.col("label").cast("string"),
            F.substring(text_bytes, start + 1, WINDOW_BYTES).alias("window"),
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("window", "ascending")])
    )
    languages, offsets, counts = np.unique(
        examples["label"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = BidirectionalGru.random(hidden_size, max(1, len(languages)), rng)
    if len(languages) < 2:
        return LanguageModel(languages.tolist() or [UNDETERMINED], network)

    windows, _ = _split_into_windows(
        Ragged.from_binary(examples["window"].combine_chunks())
    )
    optimizer = Adam(network)
    for step in range(updates):
        labels = rng.integers(len(languages), size=WINDOWS_PER_UPDATE)
        _, gradients = network.gradients(
            windows[:, offsets[labels] + rng.integers(counts[labels])], labels
        )
        norm = max(
            1.0, sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        optimizer.step(
            [gradient / norm for gradient in gradients],
            LEARNING_RATE * (1 - step / updates),
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``share``.

    ``score`` is the probability of the predicted language and ``share`` is the fraction of bytes labelled with
    it; a low share indicates mixed-language text. Null texts and texts without letters get ``und`` with 0 for
    both. Ties between languages are broken alphabetically.
    """

    def predict_languages(texts: pa.Array) -> Columns:
        probs, shares = model.pool(texts)
        predictions = probs.argmax(axis=1)
        row_indices = np.arange(len(texts))
        languages = np.where(
            _has_letter(texts),
            np.array(model.languages, object)[predictions],
            UNDETERMINED,
        )
        return languages, *(
            np.where(languages == UNDETERMINED, 0, values[row_indices, predictions])
            for values in (probs, shares)
        )

    return map_texts(
        select_id_and_text(docs),
        predict_languages,
        "lang_pred string, score double, share double",
    )


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and single-language ``spans``, each with ``start``, ``length`` and ``lang``.

    Spans use zero-based UTF-8 byte offsets and cover the text without gaps. A character takes the label of its
    first byte, so it is never split across spans. Null or empty texts have no spans, and any other text without
    letters has a single ``und`` span.
    """
    languages = pa.array([*model.languages, UNDETERMINED])

    def predict_spans(texts: pa.Array) -> Columns:
        text_bytes = Ragged.from_binary(texts)
        labels = np.where(
            np.repeat(_has_letter(texts), text_bytes.lengths()),
            model.label(text_bytes).values,
            len(languages) - 1,
        )
        char_starts = text_bytes.with_values(np.arange(len(labels))).where(
            text_bytes.values & 0xC0 != 0x80
        )
        is_span_start = np.diff(labels[char_starts.values], prepend=-1) != 0
        is_span_start[char_starts.offsets[:-1][char_starts.lengths() > 0]] = True
        starts = char_starts.where(is_span_start)
        extents = starts.values - text_bytes.offsets[starts.owners()], np.diff(
            starts.values, append=len(labels)
        )
        fields = [
            *(values.astype(np.int32) for values in extents),
            languages.take(labels[starts.values]),
        ]
        return [
            starts.with_values(
                pa.StructArray.from_arrays(fields, ["start", "length", "lang"])
            ).to_lists()
        ]

    return map_texts(
        select_id_and_text(docs),
        predict_spans,
        "spans array<struct<start: int, length: int, lang: string>>",
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)


def _split_into_windows(text_bytes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a (time, window) byte matrix and each window's text index. The last window of each text is padded."""
    window_counts = -(-text_bytes.lengths() // WINDOW_BYTES)
    starts = lengths_to_offsets(window_counts) * WINDOW_BYTES
    symbols = np.full(starts[-1], PADDING, np.int16)
    for text_index, (start, length) in enumerate(
        zip(starts.tolist(), text_bytes.lengths().tolist())
    ):
        symbols[start : start + length] = text_bytes[text_index]
    return np.ascontiguousarray(symbols.reshape(-1, WINDOW_BYTES).T), np.repeat(
        np.arange(len(text_bytes)), window_counts
    )
