"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a session, the previous stage's output, and the directory of corpus tables.
All but the last are filters that preserve extra columns and nulls. Empty input produces empty output.
Texts are scored and encoded without truncation. Rows with a null id are processed normally, except that
they are never treated as near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.llm.bpe import encode_documents
from numeraire.llm.decontamination import drop_contaminated
from numeraire.llm.exact_duplicates import drop_exact_duplicates
from numeraire.llm.near_duplicates import drop_near_duplicates
from numeraire.llm.quality import drop_low_quality
from numeraire.llm.queries import (
    BYTE_RANKS,
    build_quality_model,
    read_repartitioned,
    read_table,
    resolve_table_location,
    resolve_tokenizer_file,
)
from numeraire.sinks.warehouse import Warehouse

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and blank texts, and those rejected by a quality model built from the labelled documents."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping one row: the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, their byte offsets, and the SHA-256 of the decoded bytes."""
    return encode_documents(
        docs, resolve_tokenizer_file(BYTE_RANKS), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "offsets",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", keep_one_of_equal),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet in ``stages/<name>``.

    An interrupted run resumes after its last completed stage if ``output_dir`` and the input tables are
    unchanged. Without an ``output_dir``, results are kept in the cluster's scratch space until the application ends.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_repartitioned(spark, sf_dir)
    input_locations = (
        resolve_table_location(spark, sf_dir, name) for name in INPUT_TABLES
    )
    lineage = [
        [location.uri, location.size(), location.modified_at()]
        for location in input_locations
    ]
    for name, stage in STAGES:
        table = warehouse.table("stages", name)
        if not table.exists() or table.properties()["made_from"] != lineage:
            table.overwrite(stage(spark, docs, sf_dir), made_from=lineage)
        docs = table.read()
        lineage = table.current.location.uri
    return docs
