"""Jobs that run each operator with its production settings on a directory of corpus tables.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each job reads only the tables it needs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.llm import bpe, language, quality, token_files, toxicity, web_archives
from numeraire.llm.decontamination import flag_contaminated
from numeraire.llm.exact_duplicates import find_exact_duplicates
from numeraire.llm.near_duplicates import find_near_duplicates
from numeraire.llm.sharding import assign_shards
from numeraire.locations import Location, materialize, get_shared_scratch_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# The largest table to repartition (copying it takes seconds), and the minimum input that justifies a task.
MAX_SPREAD_BYTES = 256 * 2**20
MIN_TASK_BYTES = 2**20


def resolve_table_location(
    spark: SparkSession, input_dir: str | list[str], table: str
) -> Location:
    """Return the table's location in the first input directory that contains it, falling back to the last."""
    input_dirs = input_dir if isinstance(input_dir, list) else [input_dir]
    *candidates, fallback = (
        Location(spark, directory) / f"{table}.parquet" for directory in input_dirs
    )
    return next(filter(Location.exists, candidates), fallback)


def read_table(
    spark: SparkSession, input_dir: str | list[str], table: str
) -> DataFrame:
    return spark.read.parquet(resolve_table_location(spark, input_dir, table).uri)


def read_repartitioned(
    spark: SparkSession, input_dir: str | list[str], table: str = "documents"
) -> DataFrame:
    """Read a table for expensive text processing, repartitioning it if it is small and has fewer files than cores.

    Spark cannot split a Parquet row group, so such a table could otherwise be processed on a single core.
    """
    df = read_table(spark, input_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files >= num_cores:
        return df
    size_bytes = resolve_table_location(spark, input_dir, table).size()
    num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        materialize(df.repartition(num_partitions))
        if num_files < num_partitions and size_bytes <= MAX_SPREAD_BYTES
        else df
    )


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, input_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, input_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def build_quality_model(spark: SparkSession, input_dir: str) -> quality.QualityModel:
    docs = read_table(spark, input_dir, "documents")
    return quality.train_quality_model(
        docs, read_training_labels(spark, input_dir, "quality")
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality from the labels of its nearest neighbours."""
    scores = quality.score_quality(
        read_repartitioned(spark, input_dir), build_quality_model(spark, input_dir)
    )
    return _with_prediction(scores, quality.DEFAULT_QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language using a model trained on documents with a language label."""
    docs = read_repartitioned(spark, input_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "share"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transitively cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_repartitioned(spark, input_dir), shingle_words=3, threshold=0.85
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    docs = read_repartitioned(spark, input_dir)
    ranks_path = resolve_tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return bpe.encode_documents(docs, ranks_path, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as Huffman-coded token ids, read them back, and return each one's offset and checksum."""
    docs = read_repartitioned(spark, input_dir)
    output_path = output_dir or get_shared_scratch_dir(spark).new_child("ids").uri
    tokens = token_files.tokenize(
        docs,
        resolve_tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )
    token_files.write_token_files(tokens, output_path)
    stored_tokens = token_files.read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity from the subwords it shares with documents labelled toxic."""
    docs = read_repartitioned(spark, input_dir)
    model = toxicity.train_toxicity_model(
        docs, read_training_labels(spark, input_dir, "toxic")
    )
    return _with_prediction(
        toxicity.score_toxicity(docs, model), toxicity.DEFAULT_TOXICITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the match location."""
    return flag_contaminated(
        read_repartitioned(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )


def balanced_shards(
    spark: SparkSession, input_dir: str, shard_count: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard changes the whole packing.
    """
    shards = assign_shards(
        read_table(spark, input_dir, "documents"), shard_count=shard_count
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical copy among those that differ from it only in whitespace."""
    return find_exact_duplicates(read_table(spark, input_dir, "documents"))


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to zipped web archives with deduplicated payloads, then read back the record metadata."""
    output_path = output_dir or get_shared_scratch_dir(spark).new_child("archives").uri
    web_archives.write_packages(
        read_repartitioned(spark, input_dir, "pages"), output_path
    )
    records = web_archives.resolve_revisits(
        web_archives.read_records(web_archives.read_index(spark, output_path))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


GROUPS = {
    "Classifying": (quality_scores, document_languages, toxicity_scores),
    "Cleaning": (
        exact_duplicate_groups,
        near_duplicate_groups,
        benchmark_contamination,
    ),
    "Encoding and storing": (
        byte_pair_round_trip,
        token_file_round_trip,
        balanced_shards,
        archived_pages,
    ),
}
