"""Stream country history rows and their corrections as they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numeraire.domain import METRICS, VALUE_COLUMNS
from numeraire.operators.countries import (
    COUNTRY_YEAR,
    deduplicate_history,
    join_countries,
)
from numeraire.operators.gold import convert_histories_to_gold, get_yearly_prices
from numeraire.plans.silver import get_history_bucket_spec
from numeraire.sinks.warehouse import GOLD, Warehouse
from numeraire.sources.tables import InputTables
from numeraire.streaming.feed import AVAILABLE_NOW, Pace, run_stream_to_table


def stream_country_gold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the gold-denominated country histories, converting and upserting only each micro-batch's rows."""
    inputs = InputTables(spark, input_dir)
    areas = inputs.read("areas")
    prices = get_yearly_prices(inputs.read("gold_prices"))
    buckets = get_history_bucket_spec(inputs)
    table = Warehouse(spark, output_dir).keyed_table(
        GOLD, "country_current", COUNTRY_YEAR, ["row_id"], buckets
    )

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        converted_df = convert_histories_to_gold(
            join_countries(
                deduplicate_history(batch_df, ["row_id", *VALUE_COLUMNS]), areas
            ),
            prices,
        )
        gold_columns = [f"{metric}_gold" for metric in METRICS]
        table.upsert(
            converted_df.select(*COUNTRY_YEAR, "row_id", "usd_per_kg", *gold_columns),
            batch=batch_key,
        )

    return run_stream_to_table(
        inputs.stream("country_bronze", pace.files_per_batch).drop("country_name"),
        table,
        upsert_batch,
        pace,
    )
