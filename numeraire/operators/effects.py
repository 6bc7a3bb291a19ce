"""Least-squares fit of two-way (country and year) fixed effects on an unbalanced panel.

Demeaning by country eliminates the country effects (Frisch and Waugh, 1933), leaving one normal
equation per year. Spark aggregates these equations in a single pass and they are solved directly, so
the result is the fully converged solution without any iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numeraire.operators.countries import COUNTRY_SERIES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_two_way_fit(df: DataFrame, value_col: str) -> DataFrame:
    """Fit ``value_col`` per metric and add ``fitted``, the sum of each row's country and year effects."""
    series = df.groupBy(*COUNTRY_SERIES).agg(
        F.collect_list(F.struct("year", value_col)).alias("points")
    )
    year_effects = (
        series.select(
            "metric",
            F.col("points.year").alias("years"),
            F.col(f"points.{value_col}").alias("levels"),
        )
        .mapInPandas(
            _compute_equation_terms,
            "metric string, year int, other_year int, weight double, target double",
        )
        .groupBy("metric", "year", "other_year")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy("metric")
        .applyInPandas(
            _solve_year_effects, "metric string, year int, year_effect double"
        )
    )
    year_effect = F.col("year_effect")
    country_effect = F.avg(F.col(value_col) - year_effect).over(
        Window.partitionBy(*COUNTRY_SERIES)
    )
    # Safe to broadcast: there is only one row per metric and calendar year.
    joined = df.join(F.broadcast(year_effects), ["metric", "year"], "left")
    return joined.withColumn("fitted", year_effect + country_effect).drop(year_effect)


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield per-batch partial sums of the normal equations: ``weight`` (matrix) and ``target`` (right-hand side)."""
    for batch in batches:
        for metric, series in batch.groupby("metric"):
            lengths = series["years"].map(len).to_numpy()
            country_idx = np.repeat(np.arange(len(series)), lengths)
            years, year_idx = np.unique(
                np.concatenate(series["years"].to_list()), return_inverse=True
            )
            levels = np.concatenate(series["levels"].to_list())

            observed = np.zeros((len(series), len(years)))
            observed[country_idx, year_idx] = 1
            weights = (
                np.diag(observed.sum(axis=0))
                - (observed / lengths[:, None]).T @ observed
            )
            targets = np.bincount(
                year_idx,
                levels - (np.bincount(country_idx, levels) / lengths)[country_idx],
            )
            yield pd.DataFrame(
                {
                    "metric": metric,
                    "year": np.repeat(years, len(years)),
                    "other_year": np.tile(years, len(years)),
                    "weight": weights.ravel(),
                    "target": np.diag(targets).ravel(),
                }
            )


def _solve_year_effects(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve for one metric's year effects. They are identified only up to a constant, which does not affect the fit."""
    weights = terms.pivot(index="year", columns="other_year", values="weight").fillna(0)
    targets = terms.groupby("year")["target"].sum()
    # Rescale so that lstsq does not treat a year with few countries as part of the null space.
    scale = np.sqrt(np.maximum(np.diag(weights), 0.5))
    solution = np.linalg.lstsq(
        weights / np.outer(scale, scale), targets / scale, rcond=1e-11
    )[0]
    return pd.DataFrame(
        {
            "metric": terms["metric"].iat[0],
            "year": weights.index,
            "year_effect": solution / scale,
        }
    )
