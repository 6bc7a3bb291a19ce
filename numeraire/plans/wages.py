"""Jobs over all years of the wage archive. Only the latest release of each annual wage is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE
from numeraire.functions.money import (
    convert_to_dollars,
    convert_to_gold,
    percent_change,
)
from numeraire.operators.countries import join_wages_to_countries
from numeraire.operators.fx import attach_rates
from numeraire.operators.gold import (
    attach_prices,
    get_positive_prices,
    get_yearly_prices,
)
from numeraire.operators.releases import WAGE_SERIES_KEY, get_latest_wages
from numeraire.operators.series import year_ordered_window, lag_one_year
from numeraire.plans.currencies import read_archive_rates
from numeraire.sources.tables import InputTables

WAGE_KEY_COLUMNS = ("metric", "ref_area", "unit_measure", "sex", "year")


def _read_local_currency_wages(inputs: InputTables) -> DataFrame:
    return get_latest_wages(inputs.read("wage_observations")).withColumnRenamed(
        "obs_value", "wage_local"
    )


def wage_usd(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each wage to dollars at that year's exchange rate; the result is null if the rate is missing."""
    inputs = InputTables(spark, input_dir)
    return attach_rates(
        _read_local_currency_wages(inputs), read_archive_rates(inputs)
    ).select(
        *WAGE_KEY_COLUMNS,
        "currency",
        "wage_local",
        "exchange_rate",
        convert_to_dollars("wage_local").alias("wage_dollars"),
    )


def wage_gold_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert national and regional wages from local currency to dollars and gold, and add the country name."""
    inputs = InputTables(spark, input_dir)
    wages = join_wages_to_countries(
        _read_local_currency_wages(inputs).where(F.col("wage_local").isNotNull()),
        inputs.read("areas"),
    )
    wages_with_rates = attach_rates(wages, read_archive_rates(inputs), "inner")
    dollars = convert_to_dollars("wage_local")
    return attach_prices(
        wages_with_rates, get_yearly_prices(inputs.read("gold_prices")), "left"
    ).select(
        *WAGE_KEY_COLUMNS,
        COUNTRY_CODE,
        "country_region",
        "wage_local",
        dollars.alias("wage_dollars"),
        convert_to_gold(dollars).alias("gold_kg"),
    )


def wage_yoy_by_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each wage with the previous year's wage for the same sex and unit.

    ``area_matches`` is the number of previous-year rows that would match if wages were joined on area alone.
    """
    # Releases are deduplicated first, so each area has only one row per unit, sex and year.
    wages = _read_local_currency_wages(InputTables(spark, input_dir)).repartition(
        "ref_area", "metric"
    )
    previous_year_window = year_ordered_window(["ref_area", "metric"]).rangeBetween(
        -1, -1
    )
    return wages.withColumn(
        "previous_local", lag_one_year("wage_local", WAGE_SERIES_KEY)
    ).select(
        *WAGE_KEY_COLUMNS,
        "wage_local",
        "previous_local",
        percent_change("wage_local", "previous_local").alias("percentage_change"),
        F.count("*").over(previous_year_window).alias("area_matches"),
    )


def wage_change_decomposition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each wage's year-over-year change in gold into a product of pay, currency and gold price factors."""
    inputs = InputTables(spark, input_dir)
    wages_with_rates = attach_rates(
        _read_local_currency_wages(inputs).where(F.col("wage_local") > 0),
        read_archive_rates(inputs),
        "inner",
    )
    wages_with_prices = attach_prices(
        wages_with_rates, get_positive_prices(inputs.read("gold_prices"))
    )
    factors = wages_with_prices.select(
        *WAGE_KEY_COLUMNS,
        (F.col("wage_local") / lag_one_year("wage_local", WAGE_SERIES_KEY)).alias(
            "pay_factor"
        ),
        (lag_one_year("exchange_rate", WAGE_SERIES_KEY) / F.col("exchange_rate")).alias(
            "currency_factor"
        ),
        (lag_one_year("usd_per_kg", WAGE_SERIES_KEY) / F.col("usd_per_kg")).alias(
            "price_factor"
        ),
    ).where(F.col("pay_factor").isNotNull())
    return factors.withColumn(
        "gold_factor",
        F.col("pay_factor") * F.col("currency_factor") * F.col("price_factor"),
    )


def wage_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum-to-average and female-to-male wage ratios per area, unit and year."""

    def get_wage(metric: str, sex: str) -> Column:
        return F.max(
            F.when(
                (F.col("metric") == metric) & (F.col("sex") == sex), F.col("wage_local")
            )
        )

    ratios = {
        "minimum_to_average": get_wage("minimum_wage", "TOTAL")
        / get_wage("average_wage", "TOTAL"),
        "female_to_male": get_wage("average_wage", "F") / get_wage("average_wage", "M"),
    }
    return (
        _read_local_currency_wages(InputTables(spark, input_dir))
        .where((F.col("wage_local") > 0) & F.col("unit_measure").isNotNull())
        .groupBy("ref_area", "unit_measure", "year")
        .agg(*(ratio.alias(name) for name, ratio in ratios.items()))
        .dropna(how="all", subset=list(ratios))
    )
