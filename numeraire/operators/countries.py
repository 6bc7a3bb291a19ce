"""Transformations for countries and their yearly histories.

The areas table grows with the data, so no join in this module uses a broadcast hint.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, HISTORY_COLUMNS, METRICS, VALUE_COLUMNS
from numeraire.functions.codes import slugify, strip_suffix
from numeraire.operators.newest import get_latest_records_by_id

COUNTRY_YEAR = (COUNTRY_CODE, "year")
COUNTRY_SERIES = (COUNTRY_CODE, "metric")


def select_countries(areas: DataFrame, *columns: str) -> DataFrame:
    """Select the country code and the requested ``columns`` for each area that has a display name.

    In addition to the columns of ``areas``, callers can request ``country_region`` (the display name)
    and ``country_name`` (its slug).
    """
    name = F.col("display_name")
    derived_cols = {
        COUNTRY_CODE: F.col("area_code"),
        "country_region": name,
        "country_name": slugify(name),
    }
    return (
        areas.where(name.isNotNull())
        .withColumns(derived_cols)
        .select(COUNTRY_CODE, *columns)
    )


def build_country_metric_grid(areas: DataFrame) -> DataFrame:
    """Return one row per country for each of the five metrics."""
    return select_countries(areas).withColumn("metric", F.explode(F.lit(list(METRICS))))


def join_countries(df: DataFrame, areas: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to :func:`select_countries` on the exact country code, adding the requested ``columns``."""
    # Codes are unique. A semi join would also work, but Spark pushes those down at the cost of a shuffle.
    return df.join(select_countries(areas, *columns), COUNTRY_CODE)


def join_wages_to_countries(wages: DataFrame, areas: DataFrame) -> DataFrame:
    """Join national and regional wages to their country, adding its code and ``country_region``."""
    return join_countries(
        wages.withColumn(COUNTRY_CODE, strip_suffix("ref_area")),
        areas,
        "country_region",
    )


def deduplicate_history(
    bronze: DataFrame, value_cols: Iterable[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return ``value_cols`` from the most recently loaded bronze row for each country code and year."""
    valid_df = bronze.where(F.col(COUNTRY_CODE).isNotNull() & F.col("year").isNotNull())
    return get_latest_records_by_id(valid_df, COUNTRY_YEAR, "row_id", value_cols)


def get_country_years(bronze: DataFrame, areas: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated bronze history: one row per country and year, with all five value columns."""
    return join_countries(deduplicate_history(bronze), areas, *columns)


def get_country_series(
    bronze: DataFrame,
    areas: DataFrame,
    metrics: Sequence[str] = METRICS,
    columns: Sequence[str] = (),
    together: bool = True,
) -> DataFrame:
    """Unpivot the deduplicated history to one row per country, year and metric with non-null ``dollars``.

    If ``together`` is set, repartition by country before unpivoting. This shuffles only one row per country
    and year, and downstream per-series windows and aggregations need no further shuffle.
    """
    wide = join_countries(
        deduplicate_history(bronze, (HISTORY_COLUMNS[name] for name in metrics)),
        areas,
        *columns,
    )
    if together:
        wide = wide.repartition(COUNTRY_CODE)
    stack_args = [
        arg for name in metrics for arg in (F.lit(name), HISTORY_COLUMNS[name])
    ]
    stacked = F.stack(F.lit(len(metrics)), *stack_args).alias("metric", "dollars")
    return wide.select(*COUNTRY_YEAR, *columns, stacked).where(
        F.col("dollars").isNotNull()
    )


def extend_history(
    bronze: DataFrame, updates: DataFrame, areas: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into the deduplicated country history and add the slug as ``country_name``.

    Each update replaces the entire row, and ``updates`` must have at most one row per country code and year.
    Columns are matched by name; a column missing from either side raises an error.
    """
    columns = [*COUNTRY_YEAR, *VALUE_COLUMNS]
    combined = bronze.select(*columns, "row_id").unionByName(
        updates.select(columns), allowMissingColumns=True
    )
    is_update = F.isnull("row_id")
    agg_exprs = [
        F.when(F.bool_or(is_update), F.max_by(name, is_update))
        .otherwise(F.max_by(name, "row_id"))
        .alias(name)
        for name in VALUE_COLUMNS
    ]
    merged = combined.where(F.isnotnull("year")).groupBy(*COUNTRY_YEAR).agg(*agg_exprs)
    return join_countries(merged, areas, "country_name").select(
        *COUNTRY_YEAR, "country_name", *VALUE_COLUMNS
    )
