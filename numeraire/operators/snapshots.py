"""Build a run's snapshots from parsed service responses, comparing the latest year with the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, HISTORY_COLUMNS, VALUE_COLUMNS
from numeraire.functions.money import (
    convert_to_dollars,
    convert_to_gold,
    percent_change,
    percent_growth,
)
from numeraire.operators.countries import join_wages_to_countries
from numeraire.operators.fx import attach_rates
from numeraire.operators.gold import Price
from numeraire.operators.newest import get_latest_records, latest_struct
from numeraire.operators.releases import (
    WAGE_OBSERVATION_KEY,
    WAGE_SERIES_KEY,
    filter_annual_wages,
)
from numeraire.sources.indicators import ENTRY_ORDER
from numeraire.sources.wages import LINE_ORDER


def compute_indicator_yoy(entries: DataFrame, latest_year: int) -> DataFrame:
    """Return the latest value, previous-year value and change per metric and code present in ``latest_year``."""
    year = F.col("year")
    year_pairs = entries.groupBy(COUNTRY_CODE, "metric").agg(
        latest_struct(
            ENTRY_ORDER, ["obs_value", "country_region"], year == latest_year
        ).alias("latest"),
        latest_struct(ENTRY_ORDER, ["obs_value"], year == latest_year - 1).alias(
            "previous"
        ),
    )
    return year_pairs.where(F.col("latest").isNotNull()).select(
        "metric",
        COUNTRY_CODE,
        "latest.country_region",
        F.col("latest.obs_value").alias("latest_value"),
        F.col("previous.obs_value").alias("previous_value"),
        percent_change("latest.obs_value", "previous.obs_value").alias(
            "percentage_change"
        ),
    )


def join_wages_with_rates(wages: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest record per annual wage series and year, joined with its ``exchange_rate``."""
    latest = get_latest_records(
        filter_annual_wages(wages),
        WAGE_OBSERVATION_KEY,
        LINE_ORDER,
        [*LINE_ORDER, "obs_value", "obs_status"],
    )
    return attach_rates(latest, rates).drop("currency")


def join_previous_year_wages(
    wages: DataFrame, latest_year: int, by_series: bool = False
) -> DataFrame:
    """Left join the wages of ``latest_year`` to the previous year's values and exchange rates.

    ``wages`` is the output of ``join_wages_with_rates``. The join key is area and metric, so a wage can
    fan out to several rows, one per match. With ``by_series``, the join key also includes unit and sex.
    """
    join_keys = WAGE_SERIES_KEY if by_series else ("ref_area", "metric")
    latest = wages.where(F.col("year") == latest_year)
    previous = wages.where(
        (F.col("year") == latest_year - 1) & F.col("ref_area").isNotNull()
    ).select(
        *(
            F.col(name).alias(f"previous_year_{name}")
            for name in (*join_keys, "obs_value", "exchange_rate")
        )
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"previous_year_{name}")) for name in join_keys
    ]
    return latest.join(previous, join_conditions, "left").select(
        "metric",
        "ref_area",
        "unit_measure",
        "sex",
        "obs_value",
        "obs_status",
        "previous_year_obs_value",
        "previous_year_exchange_rate",
        "exchange_rate",
    )


def build_metric_panel(
    wages: DataFrame,
    indicator_yoy: DataFrame,
    latest_year: int,
    require_minimum_wage: bool = True,
) -> DataFrame:
    """Pivot all five metrics for ``latest_year``, in dollars, to one row per area using a single shuffle.

    An area's wage comes from its last record, regardless of sex or unit. With ``require_minimum_wage``,
    areas without a minimum wage record are dropped.
    """
    metric = F.col("metric")
    wage_values = wages.where(
        (F.col("year") == latest_year) & F.col("ref_area").isNotNull()
    ).select(
        F.col("ref_area").alias(COUNTRY_CODE),
        metric,
        convert_to_dollars("obs_value").alias("dollars"),
        *LINE_ORDER,
    )
    indicator_values = indicator_yoy.select(
        COUNTRY_CODE, metric, F.col("latest_value").alias("dollars")
    )
    aggregates = [
        latest_struct(LINE_ORDER, ["dollars"], metric == name).alias(column)
        for name, column in HISTORY_COLUMNS.items()
    ]
    panel = (
        wage_values.unionByName(indicator_values, allowMissingColumns=True)
        .groupBy(COUNTRY_CODE)
        .agg(*aggregates)
    )
    if require_minimum_wage:
        panel = panel.where(F.col("minimum_wage").isNotNull())
    value_cols = [F.col(column)["dollars"].alias(column) for column in VALUE_COLUMNS]
    return panel.select(COUNTRY_CODE, *value_cols, F.lit(latest_year).alias("year"))


def build_indicator_summary(
    indicator_yoy: DataFrame, latest_price: Price, previous_price: Price
) -> DataFrame:
    """Convert year-over-year indicator values to kilograms and troy ounces of gold at each year's price."""
    return indicator_yoy.select(
        "metric",
        COUNTRY_CODE,
        "country_region",
        F.col("latest_value").alias("latest_dollars"),
        F.col("previous_value").alias("previous_dollars"),
        F.col("percentage_change").alias("percentage_change_in_dollars"),
        convert_to_gold("latest_value", latest_price.usd_per_kg).alias("gold_kg"),
        convert_to_gold("latest_value", latest_price.usd_per_oz).alias("gold_t_oz"),
        convert_to_gold("previous_value", previous_price.usd_per_kg).alias(
            "previous_gold_kg"
        ),
        convert_to_gold("previous_value", previous_price.usd_per_oz).alias(
            "previous_gold_t_oz"
        ),
    ).withColumn(
        "percentage_change_in_gold", percent_growth("gold_kg", "previous_gold_kg")
    )


def build_wage_summary(
    wage_pairs: DataFrame,
    areas: DataFrame,
    latest_price: Price,
    previous_price: Price,
    convert_dollars: bool = False,
) -> DataFrame:
    """Convert country and regional wages to kilograms of gold and compute the year-over-year change in gold.

    By default, ``wage_dollars`` is in local currency, as published. With ``convert_dollars``, it is in
    dollars and the local currency amount is appended as ``wage_local``.
    """
    local_wage = F.col("obs_value")
    dollars = convert_to_dollars("obs_value")
    gold_kg = convert_to_gold(dollars, latest_price.usd_per_kg)
    previous_dollars = convert_to_dollars(
        "previous_year_obs_value", "previous_year_exchange_rate"
    )
    yoy_change = percent_growth(
        gold_kg, convert_to_gold(previous_dollars, previous_price.usd_per_kg)
    )
    return join_wages_to_countries(wage_pairs, areas).select(
        "metric",
        F.col("ref_area").alias(COUNTRY_CODE),
        "country_region",
        (dollars if convert_dollars else local_wage).alias("wage_dollars"),
        gold_kg.alias("gold_kg"),
        yoy_change.alias("percentage_change_from_past_year"),
        *([local_wage.alias("wage_local")] if convert_dollars else []),
    )
