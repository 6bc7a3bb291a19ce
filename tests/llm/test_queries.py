"""Tests that run the jobs against the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from numeraire import sql_twins
from numeraire.cli import build_parser, main
from numeraire.llm import queries
from tests.llm.samples import count_row_occurrences
from tests.support import assert_frames_equal


def table(input_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(input_dir) / f"{name}.parquet")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_repartitions_only_small_tables_with_few_files(spark, small_dir, monkeypatch):
    source_df = queries.read_table(spark, small_dir, "documents")
    monkeypatch.setattr(queries, "MIN_TASK_BYTES", 1000)
    repartitioned_df = queries.read_repartitioned(spark, small_dir)
    assert len(repartitioned_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert count_row_occurrences(repartitioned_df, "*") == count_row_occurrences(
        source_df, "*"
    )
    monkeypatch.setattr(queries, "MAX_SPREAD_BYTES", 1000)
    assert (
        queries.read_repartitioned(spark, small_dir).inputFiles()
        == source_df.inputFiles()
    )


@pytest.mark.parametrize(
    "job", [queries.exact_duplicate_groups, queries.near_duplicate_groups]
)
def test_duplicate_groups_match_sql_equivalent(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.register("documents", table(sample_dir, "documents"))
        expected = pa.table(
            connection.sql(sql_twins.build_sql_equivalent(job.__name__))
        )
    assert not all(expected["kept"].to_pylist())
    assert_frames_equal(job(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "prediction", "truth", "accuracy"),
    [
        (queries.quality_scores, "predicted", "quality", 0.98),
        (queries.toxicity_scores, "predicted", "toxic", 0.93),
        (queries.document_languages, "lang_pred", "lang", 0.98),
    ],
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path, job, prediction, truth, accuracy
):
    docs = table(sample_dir, "documents")
    labels = table(sample_dir, "labels")
    # Corrupt the held-out labels so that any leakage into training lowers accuracy.
    docs.assign(lang=docs.lang.mask(docs.doc_id.map(is_held_out), "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    flip_mask = labels.doc_id.map(is_held_out).astype(int)
    labels.assign(
        quality=labels.quality ^ flip_mask, toxic=labels.toxic ^ flip_mask
    ).to_parquet(tmp_path / "labels.parquet")

    actual = job(spark, str(tmp_path)).toArrow().to_pandas()
    assert sorted(actual.doc_id) == sorted(docs.doc_id)
    assert actual.held_out.equals(actual.doc_id.map(is_held_out))
    eval_set = actual[actual.held_out].merge(docs if truth == "lang" else labels)
    assert (eval_set[prediction] == eval_set[truth]).mean() >= accuracy


def test_bpe_digests_match_reference_library(spark, small_dir, library_encoding):
    actual = queries.byte_pair_round_trip(spark, small_dir).toArrow().to_pandas()
    for row in table(small_dir, "documents").merge(actual, how="left").itertuples():
        ids = library_encoding.encode_ordinary(row.text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_token_files_are_contiguous_and_use_under_two_bytes_per_token(
    spark, sample_dir, tmp_path
):
    actual = (
        queries.token_file_round_trip(spark, sample_dir, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert actual.doc_id.tolist() == sorted(table(sample_dir, "documents").doc_id)
    assert (actual.start + actual.n_tokens).equals(actual.n_tokens.cumsum())
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
        < 1.3 * actual.n_tokens.sum()
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    benchmark_texts = [
        " ".join(text.split()) for text in table(sample_dir, "benchmark").text
    ]
    docs = table(sample_dir, "documents").itertuples()
    expected_ids = {
        row.doc_id
        for row in docs
        if any(map(" ".join(row.text.split()).__contains__, benchmark_texts))
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == expected_ids != set()


def test_produces_forty_balanced_shards(spark, sample_dir):
    shard_sizes = (
        queries.balanced_shards(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert shard_sizes.index.tolist() == list(range(40))
    assert shard_sizes.max() < 1.01 * shard_sizes.min()


def test_archived_pages_round_trip_via_cli(spark, small_dir, tmp_path):
    path_args = [
        "--input",
        small_dir,
        "--output",
        str(tmp_path / "archives"),
        "--result",
        str(tmp_path / "result"),
    ]
    assert main(["archived_pages", *path_args], build_parser(queries.GROUPS)) == 0
    payload_sizes = {
        row.page_id: row.payload_bytes
        for row in pd.read_parquet(tmp_path / "result").itertuples()
    }
    assert payload_sizes == {
        row.page_id: len(row.html.encode())
        for row in table(small_dir, "pages").itertuples()
    }
