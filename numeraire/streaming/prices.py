"""Streaming jobs for gold price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import PUBLISHED_KG_FACTOR
from numeraire.functions.money import kilogram_price
from numeraire.operators.newest import get_latest_records
from numeraire.sinks.warehouse import BRONZE, SILVER, Warehouse
from numeraire.sources.quotes import LIVE_PRICE, QUOTE_ORDER, parse_valid_quotes
from numeraire.sources.tables import InputTables
from numeraire.streaming.feed import (
    AVAILABLE_NOW,
    Pace,
    merge_batch_totals,
    run_stream_to_table,
)


def stream_price_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    kg_factor: float = PUBLISHED_KG_FACTOR,
) -> DataFrame:
    """Upsert each year's gold price using the previous close from its latest quote."""
    table = Warehouse(spark, output_dir).keyed_table(
        SILVER, "quoted_prices", ["year"], version=QUOTE_ORDER
    )

    def process_batch(quotes: DataFrame, batch_id: str) -> None:
        latest_closes = get_latest_records(
            quotes, ["year"], QUOTE_ORDER, [*QUOTE_ORDER, "usd_per_oz"]
        )
        table.upsert(
            latest_closes.withColumn(
                "usd_per_kg", kilogram_price("usd_per_oz", kg_factor)
            ),
            batch=batch_id,
        )

    quotes = parse_valid_quotes(
        InputTables(spark, input_dir).stream("price_quotes", pace.files_per_batch)
    )
    return run_stream_to_table(quotes, table, process_batch, pace).drop("fetched_at")


def stream_price_daily_bars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily open/high/low/close (OHLC) bars of the live gold price, deduplicating quotes by ID."""
    warehouse = Warehouse(spark, output_dir)
    dedup_table = warehouse.keyed_table(BRONZE, "quotes_seen", ["quote_id"], sort=True)
    bars_table = warehouse.keyed_table(SILVER, "daily_bars", ["quote_date"], sort=True)

    def process_batch(quotes: DataFrame, batch_id: str) -> None:
        merge_batch_totals(
            bars_table,
            _merge_bars(_quotes_to_bars(dedup_table.insert_unseen(quotes, batch_id))),
            _merge_bars,
            batch_id,
        )

    quotes = parse_valid_quotes(
        InputTables(spark, input_dir).stream("price_quotes", pace.files_per_batch),
        LIVE_PRICE,
    )
    return run_stream_to_table(
        quotes.drop("year"), bars_table, process_batch, pace
    ).select(
        "quote_date",
        F.col("first_quote.usd_per_oz").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_quote.usd_per_oz").alias("close_price"),
        "quote_count",
    )


def _quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Convert each quote to an OHLC bar, retaining timestamps so late quotes can update the open and close."""
    quote = F.struct(*QUOTE_ORDER, "usd_per_oz")
    price = F.col("usd_per_oz")
    return quotes.select(
        F.to_date("fetched_at").alias("quote_date"),
        quote.alias("first_quote"),
        quote.alias("last_quote"),
        price.alias("high_price"),
        price.alias("low_price"),
        F.lit(1).alias("quote_count"),
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    aggregations = {
        "first_quote": F.min,
        "last_quote": F.max,
        "high_price": F.max,
        "low_price": F.min,
        "quote_count": F.sum,
    }
    return bars.groupBy("quote_date").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
