"""Streaming jobs for wage releases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import EXCLUDED_WAGE_AREAS
from numeraire.functions.money import convert_to_dollars
from numeraire.locations import get_shared_scratch_dir
from numeraire.operators.expectations import WAGE_RULE
from numeraire.operators.fx import CURRENCY_YEAR, attach_rates, with_currency
from numeraire.operators.lookup import lookup
from numeraire.operators.releases import WAGE_OBSERVATION_KEY, filter_annual_wages
from numeraire.plans.currencies import read_archive_rates
from numeraire.sinks.key_ranges import build_range_predicate
from numeraire.sinks.keyed import MAX_BROADCAST_KEYS
from numeraire.sinks.snapshot import Snapshot
from numeraire.sinks.warehouse import BRONZE, REPORTS, SILVER, Warehouse
from numeraire.sources.tables import InputTables
from numeraire.streaming.feed import (
    AVAILABLE_NOW,
    Pace,
    merge_batch_totals,
    run_stream_to_table,
)


def stream_wage_usd(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Convert annual wage releases that pass the wage expectation to USD and append each exactly once.

    Exchange rates come from a snapshot of the archive taken when the stream starts.
    """
    inputs = InputTables(spark, input_dir)
    table = Warehouse(spark, output_dir).keyed_table(
        SILVER, "wage_releases_usd", ["obs_id"], sort=True
    )
    releases = filter_annual_wages(
        inputs.stream("wage_observations", pace.files_per_batch)
    )

    with get_shared_scratch_dir(spark).temporary_child("rates") as snapshot_dir:
        rates = Snapshot(snapshot_dir).write_sorted(
            read_archive_rates(inputs).select(*CURRENCY_YEAR, "rate"), CURRENCY_YEAR
        )

        def process_batch(wages: DataFrame, batch_id: str) -> None:
            valid_wages = attach_rates(
                wages, _prune_by_batch_currencies(rates, with_currency(wages)), "inner"
            ).where(WAGE_RULE.holds)
            usd_wages = valid_wages.select(
                "obs_id",
                "metric",
                "ref_area",
                "sex",
                "year",
                "currency",
                F.col("obs_value").alias("wage_local"),
                "exchange_rate",
                convert_to_dollars("obs_value").alias("wage_dollars"),
            )
            table.insert_unseen(usd_wages, batch_id)

        return run_stream_to_table(
            releases.select("obs_id", *WAGE_OBSERVATION_KEY, "obs_value"),
            table,
            process_batch,
            pace,
        )


def stream_expectation_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count deduplicated wage releases and their data quality violations per metric and publication month.

    Known currencies come from a snapshot of the areas table taken when the stream starts.
    """
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    dedup_table = warehouse.keyed_table(
        BRONZE, "wage_releases_seen", ["obs_id"], sort=True
    )
    counts_table = warehouse.keyed_table(
        REPORTS, "wage_release_quality", ["metric", "month_start"]
    )

    known_currencies = (
        inputs.read("areas")
        .select("currency", F.lit(True).alias("is_listed"))
        .distinct()
    )
    violations = {
        "no_value": F.isnull("obs_value"),
        "excluded": F.col("ref_area").isin(*EXCLUDED_WAGE_AREAS).eqNullSafe(True),
        "unknown_currency": F.isnull("is_listed"),
    }
    count_conditions = {
        "release_count": F.lit(True),
        **{name: F.col(name) for name in violations},
    }
    count_conditions["passed"] = ~F.greatest(*violations)

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*counts_table.key).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    def process_batch(currencies: Snapshot, releases: DataFrame, batch_id: str) -> None:
        flagged_releases = lookup(
            releases, _prune_by_batch_currencies(currencies, releases), ["currency"]
        ).withColumns(violations)
        new_releases = dedup_table.insert_unseen(
            flagged_releases.select("obs_id", *counts_table.key, *violations), batch_id
        )
        batch_counts = new_releases.groupBy(*counts_table.key).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        merge_batch_totals(counts_table, batch_counts, merge_counts, batch_id)

    releases = with_currency(
        inputs.stream("wage_observations", pace.files_per_batch)
    ).select(
        "obs_id",
        "metric",
        F.trunc("published_at", "month").alias("month_start"),
        "ref_area",
        "currency",
        "obs_value",
    )
    with get_shared_scratch_dir(spark).temporary_child("currencies") as snapshot_dir:
        return run_stream_to_table(
            releases,
            counts_table,
            partial(
                process_batch,
                Snapshot(snapshot_dir).write_sorted(known_currencies, ["currency"]),
            ),
            pace,
        )


def _prune_by_batch_currencies(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Read a snapshot sorted by currency, pruned to the batch's currency ranges unless there are too many currencies."""
    batch_currencies = (
        batch_df.select("currency").distinct().limit(MAX_BROADCAST_KEYS + 1).toArrow()
    )
    return snapshot.read().where(
        build_range_predicate("currency", batch_currencies["currency"])
        if len(batch_currencies) <= MAX_BROADCAST_KEYS
        else "true"
    )
