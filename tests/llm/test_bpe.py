import sys
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from numeraire.llm.bpe import BytePairCodec, decode_documents, encode_documents
from numeraire.llm.id_cache import IdCache
from numeraire.llm.pretokenizer import split_pieces
from numeraire.llm.queries import BYTE_RANKS, resolve_tokenizer_file
from numeraire.llm.ragged import Ragged
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    generate_text,
    to_string_array,
)

EDGE_CASE_TEXTS = st.lists(
    st.text("''' \n\t\xa0\x1cstrevmldS7½.é語🙂", max_size=14), max_size=6
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_file(BYTE_RANKS).read_bytes())


@settings(max_examples=600)
@given(texts=EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(split_pattern, texts):
    pieces, offsets = split_pieces(to_string_array(texts))
    actual = [
        [piece.decode() for piece in pieces[start:stop].to_pylist()]
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(split_pattern, text) for text in texts]


@pytest.mark.parametrize(
    ("first", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(first, pattern):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=single_byte_ranks, special_tokens={}
    )
    _, offsets = split_pieces(
        to_string_array(first + character for character in characters)
    )
    same_class_chars = "".join(
        characters[row] for row in np.flatnonzero(np.diff(offsets) == 1)
    )
    assert (
        same_class_chars == bytes(matcher.encode_ordinary("".join(characters))).decode()
    )


@given(
    texts=EDGE_CASE_TEXTS
    | st.lists(st.text(max_size=40), max_size=4)
    | st.lists(st.text("abe", min_size=40), max_size=2)
)
def test_token_ids_match_tiktoken_and_round_trip(codec, library_encoding, texts):
    token_ids = codec.encode(to_string_array(texts))
    assert token_ids.to_lists().to_pylist() == [
        library_encoding.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_pieces_and_special_tokens_as_ordinary_text(
    codec, library_encoding
):
    texts = [
        "a" * 30_001,
        generate_text(0, 3000).replace(" ", ""),
        " " * 999 + "=" * 777,
        "<|endoftext|>",
    ]
    assert codec.encode(
        to_string_array(texts)
    ).to_lists().to_pylist() == library_encoding.encode_ordinary_batch(texts)


def test_byte_offsets_allow_decoding_from_any_token(codec):
    text = "Grüße, it's 2½ km 🙂"
    token_ids = codec.encode(to_string_array(["before", text]))
    for token_index, offset in enumerate(codec.offsets(token_ids)[1]):
        suffix_ids = token_ids[1][token_index:]
        assert (
            codec.decode(Ragged.of_lengths(suffix_ids, [len(suffix_ids)]))[0].as_py()
            == text.encode()[offset:]
        )


@pytest.mark.parametrize("unknown", [-1, 50256])
def test_decode_rejects_out_of_vocabulary_id(codec, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(Ragged.of_lengths(np.array([unknown]), [1]))


def test_small_cache_reduces_encoding_work_and_stays_correct_on_overflow():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return Ragged.from_binary(words)

    cache = IdCache(encode, capacity=32)
    batches = [sorted(set(generate_text(seed // 2, 8).split())) for seed in range(100)]
    for words in batches:
        assert cache(to_string_array(words)).to_lists().to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert len(cache_misses) < 0.75 * sum(map(len, batches))


def test_edge_case_documents_round_trip_without_truncation(odd_docs, library_encoding):
    ranks_path = resolve_tokenizer_file(BYTE_RANKS)
    encoded = encode_documents(odd_docs, ranks_path)
    actual = Counter(
        (row["doc_id"], tuple(row["ids"]))
        for row in encoded.drop("offsets").toArrow().to_pylist()
    )
    assert actual == Counter(
        (doc_id, tuple(library_encoding.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    with_nulls = encoded.withColumn("ids", F.when(F.size("ids") > 0, F.col("ids")))
    decoded = count_row_occurrences(
        decode_documents(with_nulls, ranks_path), "doc_id", "decoded"
    )
    assert decoded == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert (
        encode_documents(docs, resolve_tokenizer_file(BYTE_RANKS), round_trip=True)
        .first()
        .decoded
        == b"a\xef\xbf\xbd"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert not encode_documents(no_docs, resolve_tokenizer_file(BYTE_RANKS)).collect()
