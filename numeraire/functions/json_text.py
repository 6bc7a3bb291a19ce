"""Strict JSON parsing using Spark's variant type."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.frames import with_column_once

# The sentinel is random so that input text cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Add a ``document`` column for use with ``extract_path``. It is null unless the text is exactly one JSON value.

    Duplicate object keys resolve to the last value. Spark only supports this through a session setting, which
    is enabled here and left enabled because it is read at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(text_column), F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_complete = F.try_variant_get("document", "$[1]", "string") == _END_SENTINEL
    return with_column_once(df, "document", wrapped).withColumn(
        "document", F.when(is_complete, F.col("document"))
    )


def extract_path(path: str, schema: str) -> Column:
    """Extract a path such as ``[0].total`` from ``document``, or null if the value cannot be cast to ``schema``."""
    return F.try_variant_get("document", f"$[0]{path}", schema)


def array_length(path: str) -> Column:
    """Return the length of the array at ``path`` in ``document``, or 0 if the value is not an array."""
    # Only the count matters, and booleans are the cheapest elements to build.
    return F.zeroifnull(F.array_size(extract_path(path, "array<boolean>")))


def as_double(value: Column) -> Column:
    """Convert a numeric variant to a double. Unlike a cast, this returns null for ``"12"`` and ``true``."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_string_or_boolean, F.try_variant_get(value, "$", "double"))


def as_bigint(value: Column) -> Column:
    """Convert an integer variant to a bigint, returning null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )
