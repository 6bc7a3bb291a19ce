"""Look up yearly gold prices and convert dollar values to gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.domain import HISTORY_COLUMNS, TRUE_KG_FACTOR
from numeraire.errors import MissingPriceError
from numeraire.functions.money import convert_to_gold, kilogram_price
from numeraire.operators.newest import get_latest_records_by_id

PRICE_COLUMNS = ("usd_per_oz", "usd_per_kg")


@dataclass(frozen=True)
class Price:
    """One year's gold prices as literal columns; either may be null."""

    usd_per_oz: Column
    usd_per_kg: Column


def get_yearly_prices(price_history: DataFrame) -> DataFrame:
    """Return the last inserted price for each year. With one row per year, the result is safe to broadcast."""
    return get_latest_records_by_id(price_history, ["year"], "price_id", PRICE_COLUMNS)


def with_true_kilograms(prices: DataFrame) -> DataFrame:
    return prices.withColumn("usd_per_kg", kilogram_price("usd_per_oz", TRUE_KG_FACTOR))


def get_positive_prices(
    price_history: DataFrame, price_col: str = "usd_per_kg"
) -> DataFrame:
    """Return ``year`` and ``price_col`` for years whose price is positive and therefore safe to divide by."""
    return (
        get_yearly_prices(price_history)
        .where(F.col(price_col) > 0)
        .select("year", price_col)
    )


def attach_prices(df: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Add the price columns with a broadcast join on year. ``prices`` must have at most one row per year."""
    return df.join(F.broadcast(prices), "year", how)


def kilogram_price_for_year(prices: DataFrame, year: int) -> Column:
    """Return the price per kilogram for ``year`` as a scalar subquery, which is null if the price is missing."""
    return prices.where(F.col("year") == year).select("usd_per_kg").scalar()


def get_required_prices(prices: DataFrame, *years: int) -> list[Price]:
    """Return the price for each of ``years``, raising ``MissingPriceError`` if any year has no row."""
    rows_by_year = {
        row.year: row for row in prices.where(F.col("year").isin(*years)).collect()
    }
    missing_years = [str(year) for year in years if year not in rows_by_year]
    if missing_years:
        raise MissingPriceError(
            f"The gold price history has no row for {' and '.join(missing_years)}"
        )
    return [
        Price(
            *(F.lit(rows_by_year[year][name]).cast("double") for name in PRICE_COLUMNS)
        )
        for year in years
    ]


def convert_series_to_gold(
    series: DataFrame, price_history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``gold_kg`` from ``dollars``. Years without a positive price are dropped unless ``how="left"``."""
    with_prices = attach_prices(series, get_positive_prices(price_history), how)
    return with_prices.withColumn("gold_kg", convert_to_gold("dollars")).drop(
        "usd_per_kg"
    )


def convert_histories_to_gold(histories: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the yearly prices and ``<metric>_gold`` for all five metrics, dropping years without a price row."""
    gold_cols = {
        f"{metric}_gold": convert_to_gold(column)
        for metric, column in HISTORY_COLUMNS.items()
    }
    return attach_prices(histories, prices).withColumns(gold_cols)
