"""Window helpers for annual time series, whose rows are unique by series key and ``year``.

Each series has one row per year, so window partitions stay small regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from numeraire.functions.money import percent_change


def year_ordered_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys).orderBy("year")


def full_series_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a window spanning all years of a series. It shares a sort with ``year_ordered_window``."""
    return year_ordered_window(series_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _shift_by_years(
    value: Column | str, series_keys: Sequence[str], lag_years: int
) -> Column:
    window = year_ordered_window(series_keys)
    is_adjacent = F.lag("year", lag_years).over(window) == F.col("year") - lag_years
    return F.when(is_adjacent, F.lag(value, lag_years).over(window))


def lag_one_year(value: Column | str, series_keys: Sequence[str]) -> Column:
    """Return the previous year's value, or null if that year is missing."""
    return _shift_by_years(value, series_keys, 1)


def lead_one_year(value: Column | str, series_keys: Sequence[str]) -> Column:
    """Return the next year's value, or null if that year is missing."""
    return _shift_by_years(value, series_keys, -1)


def compute_year_over_year(
    df: DataFrame, series_keys: Sequence[str], value_col: str = "obs_value"
) -> DataFrame:
    """Replace ``value_col`` with ``latest_value``, ``previous_value`` and their ``percentage_change``."""
    return (
        df.withColumnRenamed(value_col, "latest_value")
        .withColumn("previous_value", lag_one_year("latest_value", series_keys))
        .withColumn(
            "percentage_change", percent_change("latest_value", "previous_value")
        )
    )
