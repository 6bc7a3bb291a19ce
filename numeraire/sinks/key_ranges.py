"""Range predicates for data skipping when reading a set of keys from sorted Parquet.

Parquet prunes pages for an ``IN`` list using only the list's minimum and maximum, but evaluates
each branch of an ``OR`` separately.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa

MAX_RANGES = 512


def build_range_predicate(column: str, values: pa.ChunkedArray) -> str:
    """Build a SQL predicate that covers all non-null ``values`` with at most ``MAX_RANGES`` ranges.

    Integers and dates are split at their widest gaps. Strings are grouped into equal-sized chunks
    if there are more than ``MAX_RANGES`` of them.
    """
    values = values.drop_null().unique().sort()
    if not len(values):
        return "false"
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        split_points = np.arange(0, len(values), -(-len(values) // MAX_RANGES))[1:]
    else:
        gaps = np.diff(values.to_numpy(zero_copy_only=False).astype(np.uint64))
        widest_gap_indices = np.argsort(gaps)[::-1][: MAX_RANGES - 1]
        split_points = np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1]) + 1
    lower_bounds, upper_bounds = (
        values.take(indices).to_pylist()
        for indices in (
            np.append(0, split_points),
            np.append(split_points, len(values)) - 1,
        )
    )
    ranges = zip(map(_to_sql_literal, lower_bounds), map(_to_sql_literal, upper_bounds))
    return " OR ".join(
        f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges
    )


def _to_sql_literal(value: int | date | str) -> str:
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS string)"
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
