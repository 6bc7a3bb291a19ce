import io
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from numeraire.frames import literal_rows
from numeraire.llm.files import create_file
from numeraire.llm.huffman import CanonicalCode, compute_code_lengths
from numeraire.llm.library_encoder import encoder
from numeraire.llm.queries import WORD_TOKENIZER, resolve_tokenizer_file
from numeraire.llm.ragged import Ragged
from numeraire.llm.token_files import read_token_files, tokenize, write_token_files
from numeraire.llm.token_format import TokenFile, write_token_file
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    to_string_array,
)


def expected_packed_ids(rows: list[tuple], dtype: str) -> Counter:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(WORD_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return Counter(
        (row[0], np.array([*encoding.ids, 2], dtype).tobytes())
        for row, encoding in zip(rows, encodings)
    )


def serialize_batches(batches: list[np.ndarray], max_bits: int = 12) -> bytes:
    stream = io.BytesIO()
    code = CanonicalCode(
        compute_code_lengths(np.bincount(np.concatenate(batches)), max_bits)
    )
    write_token_file(
        stream,
        code,
        [(pa.array([0]), Ragged.of_lengths(ids, [len(ids)])) for ids in batches],
    )
    return stream.getvalue()


@given(
    counts=st.lists(st.integers(1, 10**6), min_size=1, max_size=8),
    max_bits=st.integers(3, 7),
)
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_total_bits = min(
        np.dot(candidate, sorted(counts)[::-1])
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    assert 1 <= lengths.min() <= lengths.max() <= max_bits
    assert (0.5**lengths).sum() <= 1
    assert lengths @ counts == min_total_bits


def test_canonical_codes_are_ordered_by_length_then_token_id():
    code = CanonicalCode(compute_code_lengths(np.array([1, 0, 8, 1, 3]), 8))
    assert [f"{code.codes[n]:0{code.lengths[n]}b}" for n in (2, 4, 0, 3)] == [
        "0",
        "10",
        "110",
        "111",
    ]
    assert code.lengths[1] == 0


def test_rejects_vocabulary_too_large_for_max_code_length():
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(np.ones(9, int), 3)


@given(
    sizes=st.lists(st.integers(0, 1500), min_size=1, max_size=4),
    vocabulary=st.sampled_from([1, 2, 3000]),
)
def test_supports_random_access_by_document(sizes, vocabulary):
    batches = [
        np.random.default_rng(size).zipf(1.3, size) % vocabulary for size in sizes
    ]
    token_file = TokenFile(pa.BufferReader(serialize_batches(batches)))
    assert [token_file.documents(n, n + 1)[0].tolist() for n in range(len(sizes))] == [
        ids.tolist() for ids in batches
    ]


def test_corruption_is_confined_to_one_block():
    ids = np.random.default_rng(0).zipf(1.3, 5000) % 3000
    # Deliberately corrupt the first 40 bytes.
    decoded_ids = TokenFile(
        pa.BufferReader(b"\xff" * 40 + serialize_batches([ids])[40:])
    ).tokens(0, 5000)
    assert 0 < np.flatnonzero(decoded_ids != ids).max() < 512


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(serialize_batches([np.arange(9)])[:-1]))


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(OSError), create_file(target.as_uri()) as stream:
        stream.write(b"half")
        raise OSError("The task failed, for the test")
    assert not list(tmp_path.iterdir())
    for content in (b"first attempt", b"second"):
        with create_file(target.as_uri()) as stream:
            stream.write(content)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"second"]


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_match_library_encoding_of_full_text(spark, by_word):
    combining_accent = chr(0x301)
    ideographic_space = chr(0x3000)
    texts = [
        "a<|endoftext|>b <|startoftext|>",
        f"e{combining_accent} {combining_accent}e ΟΔΟΣ İx",
        f"x\xa0y\x85z\x1c w{ideographic_space}v\x0b.",
    ]
    rows = list(enumerate([*texts, "It's 'll 123,4 \x00", " ", "", "\xa0"]))
    tokens_df = tokenize(
        documents(spark, rows), resolve_tokenizer_file(WORD_TOKENIZER), 2, by_word
    )
    assert count_row_occurrences(tokens_df, "doc_id", "ids") == expected_packed_ids(
        rows, "<u2"
    )


def test_per_word_encoding_matches_full_text_encoding_on_random_texts():
    tokenizer_json = resolve_tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8")
    encode_by_word = encoder(tokenizer_json, True)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"asZ@[.,.,'!7éΣ \n\x0b\x1c\xa0",
        chr(0x301),
        "ll",
        "word",
        "<|endoftext|>",
    ]

    @settings(max_examples=500)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), max_size=4))
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_by_word(to_string_array(texts)).to_lists().to_pylist() == expected

    assert_encodings_match()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        encoder(
            resolve_tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"),
            True,
        )


def test_edge_case_rows_round_trip_in_order_across_files(spark, odd_docs, tmp_path):
    output_dir = tmp_path / "with space"
    tokens_df = tokenize(
        odd_docs, resolve_tokenizer_file(WORD_TOKENIZER), 2, by_word=True
    )
    write_token_files(tokens_df, str(output_dir), tokens_per_file=300_000)
    assert len(list(output_dir.glob("*.tokens"))) > 1
    actual = (
        read_token_files(spark, str(output_dir)).toArrow().sort_by("start").to_pydict()
    )
    assert actual["doc_id"] == [-8, 1, 2, 3, 4, 5, 6, 6, 7, None, None]
    assert actual["start"] == [0, *accumulate(actual["n_tokens"][:-1])]
    assert Counter(zip(actual["doc_id"], actual["ids"])) == expected_packed_ids(
        EDGE_CASE_ROWS, "<u4"
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(output_dir))


def test_writes_uint32_and_null_token_ids(spark, tmp_path):
    packed_ids = np.array([70_000, 0, 70_000], "<u4").tobytes()
    tokens_df = literal_rows(
        spark,
        [(2, None, None), (1, 3, packed_ids)],
        "doc_id int, n_tokens bigint, ids binary",
    )
    write_token_files(tokens_df, str(tmp_path))
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == [
        (1, 0, 3, packed_ids),
        (2, 3, 0, b""),
    ]


def test_empty_input_round_trips_to_no_rows(spark, no_docs, tmp_path):
    write_token_files(
        tokenize(no_docs, resolve_tokenizer_file(WORD_TOKENIZER), 2), str(tmp_path)
    )
    assert not read_token_files(spark, str(tmp_path)).collect()
