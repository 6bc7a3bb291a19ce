"""Jobs that compute exchange rates and per-currency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import EXCHANGE_RATE
from numeraire.functions.money import convert_to_dollars, convert_to_gold
from numeraire.locations import materialize
from numeraire.operators.countries import deduplicate_history, join_countries
from numeraire.operators.fx import (
    CURRENCY_YEAR,
    forward_fill_rates,
    get_last_reported_rates,
    get_preferred_rates,
    get_valid_area_rates,
)
from numeraire.operators.gold import attach_prices, get_positive_prices
from numeraire.operators.lookup import lookup
from numeraire.operators.ordered import rank_within
from numeraire.operators.releases import get_latest_wages
from numeraire.operators.series import lag_one_year
from numeraire.sources.indicators import parse_entries_with_area_code
from numeraire.sources.tables import InputTables


def read_archive_rates(inputs: InputTables) -> DataFrame:
    return get_preferred_rates(
        inputs.read("indicator_observations"), inputs.read("areas")
    )


def fx_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the last reported rate per currency and year, even if null, as used by the yearly job."""
    inputs = InputTables(spark, input_dir)
    responses = inputs.read("indicator_responses").where(
        F.col("metric") == EXCHANGE_RATE
    )
    return get_last_reported_rates(
        parse_entries_with_area_code(responses), inputs.read("areas")
    )


def fx_preferred_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one positive archived rate per currency and year, preferring a currency union's own rate."""
    return read_archive_rates(InputTables(spark, input_dir))


def fx_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find currencies whose areas report different rates for a year, with the range and the exact median."""
    inputs = InputTables(spark, input_dir)
    areas = inputs.read("areas")
    # Only shared currencies can conflict, so filtering on them removes most areas early.
    shared_currencies = areas.groupBy("currency").count().where(F.col("count") > 1)
    rates = get_valid_area_rates(
        inputs.read("indicator_observations"),
        lookup(areas, shared_currencies, ["currency"], "left_semi"),
    ).select(*CURRENCY_YEAR, "area_code", "rate")

    rate = F.col("rate")
    rank = F.col("rank")
    group_size = F.col("group_size")
    lower_median = F.max(F.when(2 * rank <= group_size + 1, rate))
    upper_median = F.max(F.when(2 * rank <= group_size + 2, rate))
    return (
        rank_within(rates, CURRENCY_YEAR, "rate", identity=["area_code", "year"])
        .groupBy(*CURRENCY_YEAR)
        .agg(
            F.count("*").alias("area_count"),
            F.count_distinct(rate).alias("distinct_rates"),
            F.min(rate).alias("min_rate"),
            ((lower_median + upper_median) / 2).alias("median_rate"),
            F.max(rate).alias("max_rate"),
        )
        .where(F.col("distinct_rates") > 1)
        .withColumn("spread_ratio", F.col("max_rate") / F.col("min_rate"))
    )


def fx_carry_forward(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return wages whose year has no exchange rate, converted by forward-filling the most recent earlier rate."""
    inputs = InputTables(spark, input_dir)
    wages = get_latest_wages(inputs.read("wage_observations"), "obs_id").where(
        F.col("obs_value").isNotNull()
    )
    return forward_fill_rates(wages, read_archive_rates(inputs)).select(
        "obs_id",
        "metric",
        "ref_area",
        "year",
        "currency",
        F.col("obs_value").alias("wage_local"),
        "rate_year",
        "exchange_rate",
        convert_to_dollars("obs_value").alias("wage_dollars"),
    )


def gold_price_local_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the gold price per ounce for each currency and year, and its ratio to the previous year's price."""
    inputs = InputTables(spark, input_dir)
    rates_with_prices = attach_prices(
        read_archive_rates(inputs),
        get_positive_prices(inputs.read("gold_prices"), "usd_per_oz"),
    )
    local_prices = rates_with_prices.select(
        *CURRENCY_YEAR,
        "rate",
        (F.col("rate") * F.col("usd_per_oz")).alias("local_per_oz"),
    )
    return local_prices.withColumn(
        "change_factor",
        F.try_divide("local_per_oz", lag_one_year("local_per_oz", ["currency"])),
    )


def currency_area_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate annual GDP and current account balance in gold, per currency and across all countries.

    Currency unions are excluded to avoid double-counting their members.
    """
    inputs = InputTables(spark, input_dir)
    history = deduplicate_history(
        inputs.read("country_bronze"),
        ["gdp_ppp_dollars", "current_account_balance_dollars"],
    )
    history_with_currency = join_countries(
        history, inputs.read("areas").where(~F.col("is_union")), "currency"
    )
    totals = materialize(
        history_with_currency.groupingSets(
            [["year", "currency"], ["year"]], "year", "currency"
        ).agg(
            F.count("*").alias("country_count"),
            F.sum("gdp_ppp_dollars").alias("gdp"),
            F.sum("current_account_balance_dollars").alias("balance"),
        )
    )

    is_grand_total = F.isnull("currency")
    grand_totals = attach_prices(
        totals.where(is_grand_total), get_positive_prices(inputs.read("gold_prices"))
    )
    yearly_lookup = grand_totals.select(
        "year", "usd_per_kg", convert_to_gold("gdp").alias("all_gold_kg")
    )
    return attach_prices(totals, yearly_lookup).select(
        "year",
        F.when(is_grand_total, "all").otherwise("currency").alias("scope"),
        "currency",
        "country_count",
        convert_to_gold("gdp").alias("gdp_gold_kg"),
        convert_to_gold("balance").alias("balance_gold_kg"),
        F.try_divide(convert_to_gold("gdp"), "all_gold_kg").alias("gdp_share"),
    )
