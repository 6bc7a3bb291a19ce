"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from numeraire.llm.corpus import sanitize_text
from numeraire.llm.ragged import split_by_size
from numeraire.locations import get_shared_scratch_dir

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, which caps the row count in slices of very short texts.
ROW_BYTES = 512


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with the columns ``func`` derives from it."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_batches(
        df,
        map_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``. Only the text is sent to Python, and there is no shuffle."""
    ship_library(docs.sparkSession)

    def apply_predicate(texts: pa.Array) -> pa.Array:
        batches = slice_batches(pa.table({"text": texts}).to_batches(), "text")
        return pa.array(
            np.concatenate(
                [np.empty(0, bool), *(predicate(batch["text"]) for batch in batches)]
            )
        )

    return docs.where(F.arrow_udf(apply_predicate, "boolean")(sanitize_text()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        for start, stop in split_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("numeraire", resources.files("numeraire"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    zip_path = get_shared_scratch_dir(spark) / f"numeraire-{id(spark)}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())
