"""Parse gold price service responses: one JSON object per poll, in dollars per troy ounce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.frames import with_column_once
from numeraire.functions import json_text
from numeraire.functions.money import finite_or_null, positive_or_null

PREVIOUS_CLOSE = "prev_close_price"
LIVE_PRICE = "price"
QUOTE_SCHEMA = f"struct<{PREVIOUS_CLOSE}: variant, {LIVE_PRICE}: variant>"

# Sort key that orders quotes from oldest to newest.
QUOTE_ORDER = ("fetched_at", "quote_id")


def parse_quotes(quotes: DataFrame, price_field: str = PREVIOUS_CLOSE) -> DataFrame:
    """Parse every quote, extracting ``price_field`` as ``usd_per_oz``, which is positive or null.

    ``well_formed`` indicates whether the body is a JSON object.
    """
    parsed_df = json_text.with_parsed_json(quotes, "body").withColumn(
        "quote", json_text.extract_path("", QUOTE_SCHEMA)
    )
    parse_result = F.struct(
        F.isnotnull("quote").alias("well_formed"),
        json_text.as_double(F.col("quote")[price_field]).alias("price"),
    )
    return with_column_once(parsed_df, "read", parse_result).select(
        *QUOTE_ORDER,
        "read.well_formed",
        positive_or_null(finite_or_null("read.price")).alias("usd_per_oz"),
    )


def parse_valid_quotes(
    quotes: DataFrame, price_field: str = PREVIOUS_CLOSE
) -> DataFrame:
    """Return the ``parse_quotes`` rows that have a price, with ``year`` derived from the fetch timestamp."""
    valid_quotes = parse_quotes(quotes, price_field).where(F.isnotnull("usd_per_oz"))
    return valid_quotes.select(
        *QUOTE_ORDER, F.year("fetched_at").alias("year"), "usd_per_oz"
    )
