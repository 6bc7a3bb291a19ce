"""Streaming jobs for indicator responses and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, INDICATORS
from numeraire.operators.expectations import INDICATOR_RULES, passes_drop_rules
from numeraire.operators.newest import RELEASE_ORDER, get_latest_records
from numeraire.operators.releases import (
    INDICATOR_OBSERVATION_KEY,
    INDICATOR_SERIES,
    filter_releases_with_area_code,
)
from numeraire.operators.series import lag_one_year, compute_year_over_year
from numeraire.plans.indicators import YOY_COLUMNS
from numeraire.sinks.warehouse import SILVER, Warehouse
from numeraire.sources.indicators import ENTRY_ORDER, parse_entries_with_area_code
from numeraire.sources.tables import InputTables
from numeraire.streaming.feed import AVAILABLE_NOW, Pace, run_stream_to_table


def stream_indicator_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest value per metric, year and area; a late-arriving older response never overwrites it."""
    key_cols = [COUNTRY_CODE, "metric", "year"]
    value_cols = ["country_region", "obs_value", "response_id"]
    table = Warehouse(spark, output_dir).keyed_table(
        SILVER, "indicator_current", key_cols, version=["response_id"]
    )

    def process_batch(entries: DataFrame, batch_id: str) -> None:
        table.upsert(
            get_latest_records(entries, key_cols, ENTRY_ORDER, value_cols).select(
                "metric", "year", COUNTRY_CODE, *value_cols
            ),
            batch=batch_id,
        )

    responses = InputTables(spark, input_dir).stream(
        "indicator_responses", pace.files_per_batch
    )
    return run_stream_to_table(
        parse_entries_with_area_code(responses), table, process_batch, pace
    )


def stream_indicator_yoy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain year-over-year indicator values, handling out-of-order releases and withdrawals.

    A state table stores the latest release of every observation, including withdrawn ones. Each micro-batch
    upserts or deletes only the year-over-year rows of the observations it changed and of the following year.
    """
    warehouse = Warehouse(spark, output_dir)
    release_cols = [*RELEASE_ORDER, "obs_value"]
    state_table = warehouse.keyed_table(
        SILVER,
        "indicator_figures",
        INDICATOR_OBSERVATION_KEY,
        version=RELEASE_ORDER,
        sort=True,
    )
    yoy_table = warehouse.keyed_table(
        SILVER, "indicator_pairs", INDICATOR_OBSERVATION_KEY
    )

    def process_batch(releases: DataFrame, batch_id: str) -> None:
        updates = get_latest_records(
            releases, INDICATOR_OBSERVATION_KEY, RELEASE_ORDER, release_cols
        ).withColumn("batch", F.lit(batch_id))
        is_initial_load = not state_table.exists()
        updates = state_table.upsert(updates, batch=batch_id)
        series = (
            updates
            if is_initial_load
            else state_table.read_matching(updates.select(*INDICATOR_SERIES))
        )

        flagged_series = series.select(
            *INDICATOR_OBSERVATION_KEY,
            "obs_value",
            (F.col("batch") == batch_id).alias("changed"),
        )
        affected_rows = (
            compute_year_over_year(flagged_series, INDICATOR_SERIES)
            .withColumn(
                "affected", F.col("changed") | lag_one_year("changed", INDICATOR_SERIES)
            )
            .where("affected")
        )
        yoy_table.upsert(
            affected_rows.select(*YOY_COLUMNS),
            delete_where=~passes_drop_rules(INDICATOR_RULES),
            batch=batch_id,
        )

    observations = InputTables(spark, input_dir).stream(
        "indicator_observations", pace.files_per_batch
    )
    return run_stream_to_table(
        filter_releases_with_area_code(observations, INDICATORS).select(
            *INDICATOR_OBSERVATION_KEY, *release_cols
        ),
        yoy_table,
        process_batch,
        pace,
    )
