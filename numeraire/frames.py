"""Generic DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(1)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column, evaluating an expensive ``value`` only once per row however often it is referenced.

    Spark inlines a regular column's expression into every filter on it, but never inlines a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
