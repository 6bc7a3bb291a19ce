import shutil
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, count_row_occurrences

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_pipeline_applies_each_filter_and_encodes_remaining_documents(
    spark, small_dir, tmp_path, library_encoding
):
    docs, labels, benchmark = (
        pd.read_parquet(Path(small_dir) / f"{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    labelled_docs = docs.merge(labels)
    low_quality, high_quality = (
        labelled_docs[labelled_docs.quality == quality] for quality in (0, 1)
    )
    # Reverse the word order of high-quality documents to create texts with no existing near-duplicates.
    first, second, third = (
        " ".join(text.split()[::-1])
        for text in high_quality.text[high_quality.n_chars > 2000].unique()[:3]
    )
    extra_docs = {
        1001: first,
        1002: first.replace(" ", "\n\n", 3),
        1003: second,
        1004: f"{second} with a few more words",
        1005: f"{third} {benchmark.text[0]}",
    }
    all_docs = pd.concat(
        [docs, pd.DataFrame(extra_docs.items(), columns=["doc_id", "text"])],
        ignore_index=True,
    )
    all_docs.to_parquet(tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(Path(small_dir) / f"{name}.parquet", tmp_path)

    encoded = {
        row.doc_id: row.ids
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert set(encoded) & set(extra_docs) == {1002, 1003}
    assert not set(encoded) & set(low_quality.doc_id)
    assert high_quality.doc_id.isin(encoded).mean() > 0.8
    assert encoded[1003] == library_encoding.encode_ordinary(second)


@pytest.mark.parametrize(
    ("name", "gone", "staying"),
    [
        ("quality", {1, 2, 3}, {6, 7}),
        ("exact_duplicates", {1, 2, 7}, {3, 4, 5, 6, None, -8}),
        ("near_duplicates", {7}, {1, 2, 3, 4, 5, 6, None, -8}),
        ("decontamination", set(), {1, 2, 3, 4, 5, 6, 7, None, -8}),
    ],
)
def test_filter_leaves_retained_edge_case_rows_unchanged(
    spark, odd_docs, small_dir, name, gone, staying
):
    filtered_df = FILTERS[name](spark, odd_docs, small_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    row_counts = count_row_occurrences(filtered_df, "doc_id", "text", "score")
    assert row_counts <= Counter((*row, "extra") for row in EDGE_CASE_ROWS)
    assert {row[0] for row in row_counts} & (gone | staying) == staying


def test_all_stages_handle_empty_input(spark, no_docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, no_docs, small_dir).collect()


def test_pipeline_resumes_after_failure_and_restarts_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name: str):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise OSError("stopped")
            return docs

        return name, apply

    def run_pipeline() -> Counter:
        return count_row_occurrences(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    for name in corpus_pipeline.INPUT_TABLES:
        pd.DataFrame({"doc_id": [1]}).to_parquet(tmp_path / f"{name}.parquet")
    with pytest.raises(OSError, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == {(1,): 1}
    assert started_stages == ["first", "second", "second"]

    pd.DataFrame({"doc_id": [1, 2]}).to_parquet(tmp_path / "documents.parquet")
    assert run_pipeline() == {(1,): 1, (2,): 1}
    assert started_stages[3:] == ["first", "second"]
