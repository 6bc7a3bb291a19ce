"""Batch text encoding with the tokenizers library, encoding each distinct word only once where possible."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from numeraire.llm.id_cache import IdCache
from numeraire.llm.ragged import Ragged
from numeraire.llm.words import split_on_whitespace

STRINGS_PER_CALL = 256
_PROBE_TEXT = "The cat's  toy,\tthen more.\nÉté 12 times...or so, "


@lru_cache(maxsize=1)
def encoder(definition: str, by_word: bool) -> Callable[[pa.Array], Ragged]:
    """Return a batch encoder, cached per Python worker so that the worker's tasks share its token id cache.

    ``by_word`` requires a tokenizer that splits on and discards whitespace, splits between a letter and a period
    or comma, and passes lowercase ASCII words to its model unchanged. Raises ``ValueError`` if word-level and
    full-text encoding disagree on a probe text, which only catches obvious incompatibilities.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full_text = partial(_encode_each, tokenizer)
    model_only_tokenizer = Tokenizer(tokenizer.model)
    if not by_word:
        return encode_full_text

    @IdCache
    def encode_vocabulary(words: pa.Array) -> Ragged:
        is_lowercase = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)
        lowercase_ids = _encode_each(model_only_tokenizer, words.filter(is_lowercase))
        return Ragged.interleave(
            is_lowercase, lowercase_ids, encode_full_text(words.filter(~is_lowercase))
        )

    def encode_by_word(texts: pa.Array) -> Ragged:
        words = split_on_whitespace(_insert_space_before_punctuation(texts))
        return words.texts.expand(encode_vocabulary(words.vocabulary))

    if not np.array_equal(
        *(
            encode(pa.array([_PROBE_TEXT])).values
            for encode in (encode_by_word, encode_full_text)
        )
    ):
        raise ValueError(
            "This tokenizer gives other ids when it is applied word by word."
        )
    return encode_by_word


def _insert_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma, leaving far fewer distinct words."""
    data = Ragged.from_binary(texts)
    positions = np.flatnonzero((data.values == ord(".")) | (data.values == ord(",")))
    prev_lower = data.values[positions - 1] | 0x20
    positions = positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    spaced = Ragged(
        np.insert(data.values, positions, ord(" ")),
        data.offsets + np.searchsorted(positions, data.offsets),
    )
    return spaced.to_binary().view(pa.string())


def _encode_each(tokenizer: Tokenizer, strings: pa.Array) -> Ragged:
    """Encode each string independently, passing batches as pre-tokenized input.

    The library treats each element as a separate text, and ``word_ids`` maps each token back to its element.
    """
    ids = []
    lengths = []
    strings = strings.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(strings), STRINGS_PER_CALL):
        batch = strings[start : start + STRINGS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(batch)
        ).tolist()
    return Ragged.of_lengths(np.array(ids, np.int32), np.array(lengths, np.int64))
