"""Ingestion of raw API responses into typed tables, with audits of failed and incomplete responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, PUBLISHED_KG_FACTOR
from numeraire.functions.money import kilogram_price
from numeraire.operators.newest import latest_struct, aggregate_by_key
from numeraire.sinks.warehouse import BRONZE, Warehouse
from numeraire.sources.indicators import (
    ENTRY_ORDER,
    parse_entries_with_area_code,
    parse_indicator_entries,
    summarize_indicator_responses,
)
from numeraire.sources.quotes import parse_quotes
from numeraire.sources.tables import InputTables
from numeraire.sources.wages import (
    select_accepted_wage_lines,
    line_count_aggregates,
    split_wage_bodies,
    summarize_wage_responses,
)

log = logging.getLogger(__name__)


def indicator_json_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per indicator response entry, skipping malformed bodies."""
    entries = parse_indicator_entries(
        InputTables(spark, input_dir).read("indicator_responses")
    )
    typed_entries = entries.select(
        *ENTRY_ORDER, "metric", "year", COUNTRY_CODE, "country_region", "obs_value"
    )
    return (
        Warehouse(spark, output_dir)
        .table(BRONZE, "indicator_entries")
        .overwrite(typed_entries)
        .read()
    )


def wage_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per well-formed CSV line in the wage responses.

    Unreadable bodies and rejected lines are counted in the same pass and reported in ``reports/wage_ingest``.
    """
    warehouse = Warehouse(spark, output_dir)
    observation = Observation()
    bodies = split_wage_bodies(
        InputTables(spark, input_dir).read("wage_responses")
    ).observe(
        observation,
        F.count_if(~F.col("readable")).alias("unreadable_bodies"),
        *line_count_aggregates(),
    )
    table = warehouse.table(BRONZE, "wage_lines").overwrite(
        select_accepted_wage_lines(bodies)
    )

    counts = observation.get
    log.info("Wage responses: %s", counts)
    warehouse.report(
        "wage_ingest",
        [tuple(counts.values())],
        ", ".join(f"{name} bigint" for name in counts),
    )
    return table.read()


def price_quote_ingest(
    spark: SparkSession, input_dir: str, kg_factor: float = PUBLISHED_KG_FACTOR
) -> DataFrame:
    """Return deduplicated gold quotes with status ``ok`` (has a previous close), ``no_price`` or ``malformed``."""
    close = F.col("usd_per_oz")
    status = (
        F.when(close.isNotNull(), "ok")
        .when(F.col("well_formed"), "no_price")
        .otherwise("malformed")
    )
    return (
        parse_quotes(InputTables(spark, input_dir).read("price_quotes"))
        .dropDuplicates(["quote_id"])
        .select(
            "quote_id",
            F.to_date("fetched_at").alias("quote_date"),
            status.alias("status"),
            close,
            kilogram_price(close, kg_factor).alias("usd_per_kg"),
        )
    )


def response_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each indicator response to identify failed requests and pages that were never fetched."""
    return summarize_indicator_responses(
        InputTables(spark, input_dir).read("indicator_responses")
    )


def wage_response_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each wage response to identify which need refetching and how many lines were rejected."""
    return summarize_wage_responses(
        InputTables(spark, input_dir).read("wage_responses")
    )


def run_change_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the values added, removed or changed between two consecutive runs that both fetched their year."""
    responses = (
        InputTables(spark, input_dir)
        .read("indicator_responses")
        .withColumn("fetched_in", F.year("fetched_at"))
    )
    request_key = ["metric", "year", "fetched_in"]
    fetched_in = F.col("fetched_in")
    run_year = F.col("run_year")

    # Small enough to broadcast: a few rows per metric and calendar year. Only compared responses are parsed.
    requests = responses.select(request_key).distinct()
    refetched = requests.join(
        requests.withColumn("fetched_in", fetched_in + 1), request_key
    )
    fetch_years = F.explode(F.array(fetched_in - 1, fetched_in))
    comparisons = refetched.select(
        "metric", "year", fetched_in.alias("run_year"), fetch_years.alias("fetched_in")
    )

    value_pairs = aggregate_by_key(
        parse_entries_with_area_code(
            responses.join(F.broadcast(comparisons), request_key)
        ),
        ["run_year", "metric", "year", COUNTRY_CODE],
        latest_struct(ENTRY_ORDER, ["obs_value"], fetched_in < run_year)[
            "obs_value"
        ].alias("old_value"),
        latest_struct(ENTRY_ORDER, ["obs_value"], fetched_in == run_year)[
            "obs_value"
        ].alias("new_value"),
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    return value_pairs.where(~old_value.eqNullSafe(new_value)).withColumn(
        "change_kind", change_kind
    )
