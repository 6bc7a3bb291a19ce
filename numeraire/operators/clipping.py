"""Sigma clipping: iteratively remove outliers until convergence."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from numeraire.frames import literal_rows
from numeraire.locations import materialize, get_shared_scratch_dir

# Keep values that lie exactly on a bound, regardless of floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-12


def clip_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip each group and return its ``size``, the number of values ``kept``, their ``mean`` and
    standard ``deviation``, and the number of ``passes`` that removed values.

    Each pass permanently removes values more than ``n_sigma`` population standard deviations from the
    mean. The remaining values always form an interval, so no rows are rewritten: each pass is one aggregation
    over the unconverged groups, and only their bounds carry over. Group statistics are collected to the
    driver, so the number of groups must be small; each group may be any size.
    """
    with get_shared_scratch_dir(df.sparkSession).temporary_child(
        "clipping"
    ) as temp_dir:
        return _sigma_clip(
            materialize(
                df.select(*group_cols, F.col(value_col).alias("value")), temp_dir
            ),
            list(group_cols),
            n_sigma,
        )


def _sigma_clip(df: DataFrame, group_cols: list[str], n_sigma: float) -> DataFrame:
    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    summary = df.groupBy(group_cols).agg(
        F.count("*").alias("size"), F.lit(0).alias("passes"), *agg_exprs
    )
    create_df = partial(literal_rows, df.sparkSession, schema=summary.schema)

    converged = []
    while True:
        states = [
            (state, _tighten_bounds(state, n_sigma)) for state in summary.collect()
        ]
        converged += [state for state, next_state in states if next_state is None]
        unconverged = [next_state.values() for _, next_state in states if next_state]
        if not unconverged:
            return create_df(converged).drop("low", "high")
        inliers = df.join(F.broadcast(create_df(unconverged)), group_cols).where(
            "value BETWEEN low AND high"
        )
        summary = inliers.groupBy(*group_cols, "size", "passes").agg(*agg_exprs)


def _tighten_bounds(state: Row, n_sigma: float) -> dict | None:
    """Return the group's state with the bounds for the next pass, or None if it would remove nothing."""
    margin = n_sigma * state.deviation * _TOLERANCE_FACTOR
    low = max(state.low, state.mean - margin)
    high = min(state.high, state.mean + margin)
    if (
        not math.isfinite(margin)
        or low > high
        or (low, high) == (state.low, state.high)
    ):
        return None
    return state.asDict() | {"low": low, "high": high, "passes": state.passes + 1}
