"""Resolve exchange rates reported per area to exactly one rate per currency and year for wage conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, EXCHANGE_RATE
from numeraire.functions.codes import strip_suffix
from numeraire.operators.lookup import lookup
from numeraire.operators.newest import (
    RELEASE_ORDER,
    get_latest_records,
    latest_struct,
    aggregate_by_key,
)
from numeraire.operators.series import year_ordered_window
from numeraire.sources.indicators import ENTRY_ORDER

CURRENCY_YEAR = ("currency", "year")


def _select_rate_reports(df: DataFrame) -> DataFrame:
    """Filter response entries or archived releases to exchange rates and standardise the column names."""
    reports = df.where(F.col("metric") == EXCHANGE_RATE)
    return reports.withColumnsRenamed({COUNTRY_CODE: "area_code", "obs_value": "rate"})


def _pick_rate_per_currency_year(
    area_rates: DataFrame, order_by: tuple[str, ...], count_expr: Column
) -> DataFrame:
    selected = latest_struct(order_by, ["rate", "area_code"])
    return aggregate_by_key(
        area_rates,
        CURRENCY_YEAR,
        selected["rate"].alias("rate"),
        selected["area_code"].alias("source_area"),
        count_expr,
    )


def get_last_reported_rates(entries: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the last reported ``rate`` per currency and year across the currency's areas, even if null or 0."""
    last_entry = latest_struct(ENTRY_ORDER, ["rate"]).alias("last")
    entry_count = F.count("*").alias("entries")
    per_area = aggregate_by_key(
        _select_rate_reports(entries), ["area_code", "year"], last_entry, entry_count
    )
    area_rates = per_area.select("area_code", "year", "last.*", "entries").join(
        areas, "area_code"
    )
    return _pick_rate_per_currency_year(
        area_rates, ENTRY_ORDER, F.sum("entries").alias("entry_count")
    )


def get_valid_area_rates(
    reports: DataFrame, areas: DataFrame, order_by: tuple[str, ...] = RELEASE_ORDER
) -> DataFrame:
    """Take the latest ``rate`` per area and year, keep it only if positive, and inner join to ``areas``."""
    latest_rates = get_latest_records(
        _select_rate_reports(reports), ["area_code", "year"], order_by, ["rate"]
    )
    return latest_rates.where(F.col("rate") > 0).join(areas, "area_code")


def get_preferred_rates(
    reports: DataFrame, areas: DataFrame, order_by: tuple[str, ...] = RELEASE_ORDER
) -> DataFrame:
    """Return one positive ``rate`` per currency and year, preferring currency unions, then the highest area code."""
    valid_rates = get_valid_area_rates(reports, areas, order_by)
    return _pick_rate_per_currency_year(
        valid_rates, ("is_union", "area_code"), F.count("*").alias("area_count")
    )


def with_currency(wages: DataFrame) -> DataFrame:
    return wages.withColumn("currency", strip_suffix("unit_measure"))


def attach_rates(wages: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Add each wage's ``currency`` and look up its ``exchange_rate`` by currency and year."""
    rate_lookup = rates.select(*CURRENCY_YEAR, F.col("rate").alias("exchange_rate"))
    return lookup(with_currency(wages), rate_lookup, CURRENCY_YEAR, how)


def forward_fill_rates(wages: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the wages whose year has no rate, with the forward-filled ``exchange_rate`` and its ``rate_year``.

    Only a rate followed by a gap can be carried forward, so each wage is joined to just those few rates
    for its currency rather than to every earlier year.
    """
    year = F.col("year")
    rate_year = F.col("rate_year")
    next_year = F.col("next_year")
    rates_before_gaps = rates.select(
        "currency",
        year.alias("rate_year"),
        F.col("rate").alias("exchange_rate"),
        F.lead(year).over(year_ordered_window(["currency"])).alias("next_year"),
    ).where(~next_year.eqNullSafe(rate_year + 1))
    candidates = lookup(with_currency(wages), rates_before_gaps, ["currency"], "inner")
    return candidates.where(
        (year > rate_year) & (next_year.isNull() | (year < next_year))
    ).drop(next_year)
