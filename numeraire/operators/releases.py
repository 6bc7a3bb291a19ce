"""Select the latest values from the release archives, where an observation may be published many times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, INDICATOR_COLUMNS, INDICATORS
from numeraire.operators.newest import (
    RELEASE_ORDER,
    get_latest_records,
    latest_value_per_metric,
)

INDICATOR_SERIES = ("area_code", "metric")
INDICATOR_OBSERVATION_KEY = (*INDICATOR_SERIES, "year")
WAGE_SERIES_KEY = ("ref_area", "metric", "unit_measure", "sex")
WAGE_OBSERVATION_KEY = (*WAGE_SERIES_KEY, "year")


def filter_releases_with_area_code(
    observations: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Keep indicator releases with a non-empty area code, optionally restricted to ``metrics``."""
    with_area_code = observations.where(F.col("area_code") != "")
    return (
        with_area_code
        if metrics is None
        else with_area_code.where(F.col("metric").isin(*metrics))
    )


def get_latest_indicators(
    observations: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest release's ``obs_value`` per area, metric and year, even if it is null."""
    releases = filter_releases_with_area_code(observations, metrics)
    return get_latest_records(
        releases,
        INDICATOR_OBSERVATION_KEY,
        RELEASE_ORDER,
        ["obs_value"],
        cluster_by=["metric", "year"],
    )


def select_history_releases(observations: DataFrame) -> DataFrame:
    """Select releases of the three country history indicators, renaming ``area_code`` to match that schema."""
    return observations.where(F.col("metric").isin(*INDICATORS)).withColumnRenamed(
        "area_code", COUNTRY_CODE
    )


def pivot_latest_indicators(observations: DataFrame) -> DataFrame:
    """Pivot the latest indicator values to the country history layout: one row per country code and year."""
    aggregates = latest_value_per_metric(RELEASE_ORDER, INDICATOR_COLUMNS)
    # Unlike ``aggregate_by_key``, this leaves the rows partitioned and sorted for a join with a history table.
    return (
        select_history_releases(observations)
        .groupBy(COUNTRY_CODE, "year")
        .agg(*aggregates)
    )


def filter_annual_wages(wages: DataFrame) -> DataFrame:
    """Keep only annual wages at current prices, so that values are comparable."""
    return wages.where((F.col("pay_period") == "A") & (F.col("price_base") == "V"))


def get_latest_wages(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest release's ``obs_value`` and ``extra_cols`` per annual wage series and year."""
    with_area_code = filter_annual_wages(observations).where(
        F.col("ref_area").isNotNull()
    )
    return get_latest_records(
        with_area_code, WAGE_OBSERVATION_KEY, RELEASE_ORDER, ["obs_value", *extra_cols]
    )
