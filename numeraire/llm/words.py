"""Tokenize batches of texts. Character-level operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from numeraire.llm.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Lower bound on the UTF-8 leading byte of any Han letter or numeral.
_FIRST_HAN_BYTE = 0xE3


class Words(NamedTuple):
    """Dictionary-encoded tokens: ``texts`` holds one row of ``vocabulary`` indices per text.

    The vocabulary may contain the empty string, but no text references it.
    """

    vocabulary: pa.Array
    texts: Ragged

    def hashes(self) -> Ragged:
        """Return the texts with each word replaced by its 64-bit hash."""
        return self.texts.with_values(
            hash_strings(self.vocabulary).take(self.texts.values)
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    token_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return _drop_empty_words(encoded.dictionary, token_ids)


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters, marks and digits."""
    vocabulary, token_ids = split_on_whitespace(texts)
    lowercased = pc.utf8_lower(vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\p{L}\p{M}\p{N}]", " "
    )
    subtokens = split_on_whitespace(
        pc.replace_with_mask(lowercased, has_non_alnum, cleaned)
    )
    return Words(subtokens.vocabulary, token_ids.expand(subtokens.texts))


def split_words_and_ideographs(texts: pa.Array) -> Words:
    """Tokenize into normalized words and single Han characters, since Chinese and Japanese do not use spaces."""
    words = split_normalized_words(texts)
    if Ragged.from_binary(words.vocabulary).values.max(initial=0) < _FIRST_HAN_BYTE:
        return words
    subtokens = split_on_whitespace(
        pc.replace_substring_regex(words.vocabulary, r"(\p{Han})", r" \1 ")
    )
    return Words(subtokens.vocabulary, words.texts.expand(subtokens.texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(hashes: Ragged, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    remaining = hashes.remaining()
    windows = hashes.values.copy()
    for step in range(1, min(width, len(windows))):
        np.copyto(
            windows[:-step],
            mix64(windows[:-step]) + hashes.values[step:],
            where=remaining[:-step] > step,
        )
    return mix64(windows)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _drop_empty_words(vocabulary: pa.Array, token_ids: Ragged) -> Words:
    return Words(
        vocabulary,
        token_ids.where(token_ids.values != pc.index(vocabulary, "").as_py()),
    )
