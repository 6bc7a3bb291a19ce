"""The end-to-end yearly job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    AS_PUBLISHED,
    DEFAULT_RUN_YEAR,
    INDICATORS,
    METRICS,
    WAGES,
    Conventions,
)
from numeraire.frames import literal_rows, union_all
from numeraire.plans.exports import export_country_tables, export_published
from numeraire.plans.gold import publish
from numeraire.plans.prices import PRICE_HISTORY, record_price, stored_prices
from numeraire.plans.published import gold_name, gold_table, read_gold
from numeraire.plans.run import Run, exclusive_run
from numeraire.plans.silver import (
    COUNTRY,
    SUBJECTS,
    get_silver_table_name,
    get_silver_table,
    write_expectation_log,
    write_silver,
)
from numeraire.sinks.catalog import register
from numeraire.sinks.jdbc import Database
from numeraire.sinks.warehouse import BRONZE, GOLD, SILVER, Warehouse

# The column summed for each table's control total.
_SILVER_CONTROL_COLUMNS = {
    **dict.fromkeys(WAGES, "obs_value"),
    **dict.fromkeys(INDICATORS, "latest_value"),
    COUNTRY: "gdp_ppp_dollars",
}
_GOLD_CONTROL_COLUMNS = {**dict.fromkeys(METRICS, "gold_kg"), COUNTRY: "gdp_ppp_gold"}
_TOTALS_SCHEMA = (
    "layer string, table_name string, row_count bigint, control_total double"
)

log = logging.getLogger(__name__)


def yearly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
    database: Database | None = None,
    table_per_country: bool = False,
    catalog: str | None = None,
) -> DataFrame:
    """Record the gold price, rebuild silver and publish gold; return each table's row count and control total.

    Every step is idempotent, so an interrupted job can simply be rerun. Silver tables it had already
    completed are reused, unless their inputs have changed since.

    If ``database`` is set, the published tables are also exported to it, and ``table_per_country``
    additionally exports each country's history as a separate table. If ``catalog`` is set, the silver and
    gold tables are registered in the Spark catalog database of that name so they can be queried by name.
    """
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        record_price(run)
        write_silver(run, _get_pending_silver_subjects(run))
        write_expectation_log(run)
        publish(run, SUBJECTS, stored_silver=True)
        if database:
            export_published(run.warehouse, database)
        if database and table_per_country:
            export_country_tables(run.inputs.read("areas"), database)
        if catalog:
            register_tables(run.warehouse, catalog)
        return compute_control_totals(run.warehouse)


def _get_pending_silver_subjects(run: Run) -> Sequence[str]:
    """Return the subjects still to be built when resuming a run. A completed run is rerun in full."""
    if all(run.has_written(gold_table(run.warehouse, subject)) for subject in SUBJECTS):
        return SUBJECTS
    pending = [
        subject
        for subject in SUBJECTS
        if not run.has_written(get_silver_table(run.warehouse, subject))
    ]
    log.info(
        "Run of %d: %d of %d silver tables to build",
        run.year,
        len(pending),
        len(SUBJECTS),
    )
    return pending


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Register the silver and gold tables in a Spark catalog database without moving their files."""
    warehouse.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for subject in SUBJECTS:
        register(
            get_silver_table(warehouse, subject),
            f"{database}.{get_silver_table_name(subject)}",
        )
        register(gold_table(warehouse, subject), f"{database}.{gold_name(subject)}")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored yearly table's row count and the sum of the absolute values in its control column."""
    tables = [(BRONZE, PRICE_HISTORY, stored_prices(warehouse).read(), "usd_per_kg")]
    for subject in SUBJECTS:
        silver = get_silver_table(warehouse, subject).read()
        tables.append(
            (
                SILVER,
                get_silver_table_name(subject),
                silver,
                _SILVER_CONTROL_COLUMNS[subject],
            )
        )
        tables.append(
            (
                GOLD,
                gold_name(subject),
                read_gold(warehouse, subject),
                _GOLD_CONTROL_COLUMNS[subject],
            )
        )
    control_values = union_all(
        df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS name", "1", f"abs({column}) AS figure"
        )
        for layer, name, df, column in tables
    )
    # Seed each table with a zero row so that empty tables still appear in the result.
    zero_rows = literal_rows(
        warehouse.spark,
        [(layer, name, 0, 0.0) for layer, name, _, _ in tables],
        _TOTALS_SCHEMA,
    )
    sums = [F.sum(name).alias(name) for name in ("row_count", "control_total")]
    return zero_rows.union(control_values).groupBy("layer", "table_name").agg(*sums)
