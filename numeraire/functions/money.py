"""Monetary arithmetic. A null operand or a zero divisor always returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from numeraire.domain import PUBLISHED_KG_FACTOR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace infinite values and NaN (which Spark orders above infinity) with null."""
    return F.when(F.abs(value) < float("inf"), _to_column(value))


def positive_or_null(value: Column | str) -> Column:
    return F.when(_to_column(value) > 0, _to_column(value))


def percent_change(latest: Column | str, previous: Column | str) -> Column:
    """Return the difference as a percentage of ``previous``; a negative ``previous`` flips the sign."""
    return F.try_divide(_to_column(latest) - _to_column(previous), previous) * 100


def percent_growth(latest: Column | str, previous: Column | str) -> Column:
    """Compute ``percent_change`` from the ratio, matching the formula for published gold-denominated changes."""
    return (F.try_divide(latest, previous) - 1) * 100


def convert_to_dollars(
    local_amount: Column | str, rate: Column | str = "exchange_rate"
) -> Column:
    return F.try_divide(local_amount, rate)


def convert_to_gold(
    dollars: Column | str, price: Column | str = "usd_per_kg"
) -> Column:
    """Convert a dollar amount to a weight of gold, in the unit that ``price`` is quoted in."""
    return F.try_divide(dollars, price)


def kilogram_price(
    usd_per_oz: Column | str, kg_factor: float = PUBLISHED_KG_FACTOR
) -> Column:
    return _to_column(usd_per_oz) * kg_factor
