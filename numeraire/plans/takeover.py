"""Import inputs stored as one bronze table per country and a price table without ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, VALUE_COLUMNS
from numeraire.errors import MissingPriceError
from numeraire.locations import Location
from numeraire.operators.countries import COUNTRY_YEAR, select_countries
from numeraire.operators.gold import attach_prices, get_yearly_prices
from numeraire.plans.published import from_published, published_columns
from numeraire.plans.silver import COUNTRY
from numeraire.sinks.warehouse import REPORTS, Warehouse
from numeraire.sources.loose_tables import DiscoveredTables
from numeraire.sources.tables import InputTables, get_column_types, conform_to_schema

BRONZE_SUFFIX = "_bronze"
IMPORTED = "imported"
WITHOUT_BRONZE = "countries_without_bronze"

log = logging.getLogger(__name__)


def country_tables_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    price_table: str = "gold_price",
) -> DataFrame:
    """Import the ``<country>_bronze`` tables and a price table without ids as inputs for the other jobs.

    Tables are read from ``tables_dir`` (default: ``tables`` under the input directory), laid out as described in
    :mod:`numeraire.sources.loose_tables`. The only standard input read is ``areas``. The price table must have
    ``year``, ``Price (USD per troy ounce)`` and ``Price (USD per kg)``. A missing column in any table fails the job
    before anything is written. Surrogate ids follow write order, so the latest row still takes precedence.

    Writes ``country_bronze`` and ``gold_prices`` to ``<output_dir>/imported``, which can then be used as an input
    directory, and reports the countries that have no table. Returns the latest row for each country code and
    year, joined to its gold prices.
    """
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    tables = DiscoveredTables(
        Location(spark, tables_dir) if tables_dir else inputs.folders[0] / "tables"
    )
    source_table = F.col("source_table")
    history_types = {
        name: get_column_types("country_bronze")[name]
        for name in (*COUNTRY_YEAR, *VALUE_COLUMNS)
    }
    price_types = {
        "year": "int",
        **dict.fromkeys(published_columns(COUNTRY).values(), "double"),
    }
    if tables.files.where(source_table == price_table).isEmpty():
        raise MissingPriceError(f"There is no price table {price_table}")
    history = _add_surrogate_ids(
        tables.read(source_table.endswith(BRONZE_SUFFIX), history_types), "row_id"
    )
    history = history.withColumn(
        "country_name",
        F.left(source_table, F.length(source_table) - len(BRONZE_SUFFIX)),
    )
    prices = _add_surrogate_ids(
        from_published(tables.read(source_table == price_table, price_types), COUNTRY),
        "price_id",
    )

    bronze_table_name = F.concat("country_name", F.lit(BRONZE_SUFFIX)).alias(
        "source_table"
    )
    expected_tables = select_countries(inputs.read("areas"), "country_name").select(
        COUNTRY_CODE, bronze_table_name
    )
    with warehouse.exclusive("country_tables_import"):
        history = (
            warehouse.table(IMPORTED, "country_bronze")
            .overwrite(conform_to_schema(history, "country_bronze"))
            .read()
        )
        prices = (
            warehouse.table(IMPORTED, "gold_prices")
            .overwrite(conform_to_schema(prices, "gold_prices"))
            .read()
        )
        missing_tables = expected_tables.join(tables.files, "source_table", "left_anti")
        if (
            missing_count := warehouse.table(REPORTS, WITHOUT_BRONZE)
            .overwrite(missing_tables)
            .read()
            .count()
        ):
            log.warning(
                "%d countries have no bronze table; the report %s lists them",
                missing_count,
                WITHOUT_BRONZE,
            )

    latest_rows = history.groupBy(*COUNTRY_YEAR).agg(
        F.max_by(bronze_table_name, "row_id").alias("source_table"),
        F.count("*").alias("source_rows"),
        *(F.max_by(name, "row_id").alias(name) for name in VALUE_COLUMNS),
    )
    return attach_prices(latest_rows, get_yearly_prices(prices), "left").select(
        *latest_rows.columns, "usd_per_oz", "usd_per_kg"
    )


def _add_surrogate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ids that increase with load order. Gaps are allowed so that no single task has to process all rows."""
    return df.orderBy("load_order").withColumn(
        id_column, F.monotonically_increasing_id() + 1
    )
