"""Read and write a corpus as Huffman-coded token ids in ``doc_id`` order.

In DataFrames, each document has ``n_tokens`` and a binary ``ids`` column of little-endian unsigned integers,
the layout a trainer loads. All rows use the same id width, either two or four bytes. An output directory
contains files in the :mod:`numeraire.llm.token_format` format, which share one code built from corpus-wide
token counts, and a Parquet ``manifest`` that is committed once all files are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from numeraire.llm.corpus import select_id_and_text
from numeraire.llm.files import (
    create_file,
    open_file,
    require_empty_folder,
    task_file_name,
)
from numeraire.llm.huffman import CanonicalCode, compute_code_lengths
from numeraire.llm.library_encoder import encoder
from numeraire.llm.ragged import Ragged, split_by_size
from numeraire.llm.tasks import Columns, map_batches, map_texts, slice_batches
from numeraire.llm.token_format import TokenFile, write_token_file
from numeraire.locations import Location, materialize, get_shared_scratch_dir

MANIFEST_SCHEMA = "file string, n_tokens bigint"
TOKENS_PER_READ = 2**20


def tokenize(
    docs: DataFrame, tokenizer_file: str | Path, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Encode each row with the tokenizers library, returning ``doc_id``, ``n_tokens`` and ``ids`` ending in ``eos_id``.

    Ids use two bytes if the vocabulary fits. A null or empty text produces only the EOS id. ``by_word``
    encodes each distinct word once, which is several times faster; see
    :func:`numeraire.llm.library_encoder.encoder` for the tokenizers that support it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> Columns:
        ids = encoder(broadcast_json.value, by_word)(texts)
        ids_with_eos = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], eos_id)
        return (
            ids.lengths() + 1,
            Ragged.of_lengths(ids_with_eos, ids.lengths() + 1).to_binary(),
        )

    return map_texts(select_id_and_text(docs), encode, "n_tokens bigint, ids binary")


def write_token_files(
    tokens: DataFrame,
    output_dir: str,
    tokens_per_file: int = 2**28,
    max_code_bits: int = 18,
) -> None:
    """Write rows of ``doc_id``, ``n_tokens`` and ``ids`` to a new or empty directory.

    Writes one file per shuffle partition, more if needed to stay near ``tokens_per_file``, or fewer for a small
    corpus. Null doc ids sort last, and ties are broken by a hash of the tokens. Rows are not deduplicated.
    Null ``ids`` are treated as empty. Empty input produces an empty manifest.
    """
    target = Location(tokens.sparkSession, output_dir)
    require_empty_folder(target)
    target_uri = target.qualified()
    df = tokens.select(
        F.col("doc_id").cast("bigint"),
        "n_tokens",
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )

    with get_shared_scratch_dir(tokens.sparkSession).temporary_child(
        "tokens"
    ) as scratch_dir:
        df = materialize(df, scratch_dir, compression="zstd")
        counts = _count_tokens(df)
        code_lengths = compute_code_lengths(counts, max_code_bits)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            doc_batches = (
                (batch["doc_id"], _unpack_token_ids(batch))
                for batch in slice_batches(batches, "ids")
            )
            if first_batch := next(doc_batches, None):
                file_name = task_file_name("tokens")
                with create_file(f"{target_uri}/{file_name}") as stream:
                    num_tokens = write_token_file(
                        stream,
                        CanonicalCode(code_lengths),
                        chain([first_batch], doc_batches),
                    )
                yield [file_name], [num_tokens]

        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("ids")]
        total_tokens = int(counts.sum())
        num_partitions = int(
            tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_files = max(
            total_tokens // tokens_per_file + 1,
            min(num_partitions, total_tokens // TOKENS_PER_READ),
        )
        sorted_df = df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
            (target / "manifest").uri
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and four-byte ``ids``."""
    source = Location(spark, input_dir)
    source_uri = source.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{source_uri}/{entry['file']}") as stream:
                reader = TokenFile(stream)
                for start, stop in split_by_size(
                    np.diff(reader.offsets), TOKENS_PER_READ
                ):
                    ids, global_offsets = (
                        reader.documents(start, stop),
                        entry["start"] + reader.offsets[start:stop],
                    )
                    yield reader.doc_ids[
                        start:stop
                    ], global_offsets, ids.lengths(), ids.to_binary()

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet((source / "manifest").uri)
    # An unpartitioned window is safe here because the manifest has only one row per file.
    files = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    )
    partitioned_df = files.repartition(max(1, manifest.count()))
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _unpack_token_ids(batch: pa.RecordBatch) -> Ragged:
    byte_lengths = Ragged.from_binary(batch["ids"]).lengths()
    token_counts = batch["n_tokens"].fill_null(0).to_numpy()
    for width in (2, 4):
        if np.array_equal(byte_lengths, width * token_counts):
            return Ragged.from_binary(batch["ids"], f"<u{width}")
    raise ValueError("The ids must take two bytes per token in all rows, or four.")


def _count_tokens(df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id across all rows. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            previous_counts = counts
            counts = np.bincount(_unpack_token_ids(batch).values, None, len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(df.drop("doc_id"), count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = sums
    return counts
