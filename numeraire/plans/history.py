"""Maintenance of the country dimension and the country history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    COUNTRY_CODE,
    DEFAULT_LATEST_YEAR,
    FIRST_HISTORY_YEAR,
    INDICATOR_COLUMNS,
    VALUE_COLUMNS,
    WAGES,
)
from numeraire.functions.codes import slugify
from numeraire.functions.money import convert_to_dollars
from numeraire.operators.countries import (
    COUNTRY_YEAR,
    select_countries,
    get_country_years,
    deduplicate_history,
    join_countries,
)
from numeraire.operators.fx import attach_rates, get_preferred_rates
from numeraire.operators.lookup import lookup
from numeraire.operators.newest import RELEASE_ORDER, get_latest_records
from numeraire.operators.releases import filter_annual_wages, pivot_latest_indicators
from numeraire.plans.published import HISTORY_SUFFIX
from numeraire.plans.silver import SILVER_SUFFIX, get_history_bucket_spec
from numeraire.sinks.warehouse import BRONZE, SILVER, Warehouse
from numeraire.sources.tables import InputTables

_BRONZE_HASH = "bronze_hash"


def country_dim(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country dimension with each area's slug and table names, flagging slug collisions."""
    areas = (
        InputTables(spark, input_dir)
        .read("areas")
        .withColumn("slug", slugify("display_name"))
    )
    duplicate_slugs = (
        areas.where(F.col("slug").isNotNull())
        .groupBy("slug")
        .count()
        .where(F.col("count") > 1)
    )
    currency_counts = areas.groupBy("currency").agg(
        F.count("*").alias("currency_area_count")
    )
    dimension = lookup(
        lookup(areas, duplicate_slugs, ["slug"]), currency_counts, ["currency"]
    ).select(
        "area_code",
        "display_name",
        "currency",
        F.col("display_name").isNotNull().alias("tracked"),
        "slug",
        F.concat("slug", F.lit(SILVER_SUFFIX)).alias("silver_table"),
        F.concat("slug", F.lit(HISTORY_SUFFIX)).alias("gold_table"),
        F.col("count").isNotNull().alias("slug_clash"),
        "currency_area_count",
    )
    return (
        Warehouse(spark, output_dir)
        .table(SILVER, "country_dim")
        .overwrite(dimension)
        .read()
    )


def bronze_consolidate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the bronze history by country and year, and quarantine all other rows.

    Returns the ``outcome`` of every input row: ``kept``, ``duplicate`` (same values as the kept row),
    ``conflict`` (different values), ``unknown_country`` or ``no_key`` (null country code or year).
    """
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    bronze = inputs.read("country_bronze")
    deduplicated = join_countries(
        deduplicate_history(bronze, ["row_id", *VALUE_COLUMNS]), inputs.read("areas")
    )
    history = warehouse.table(BRONZE, "country_history").overwrite(deduplicated).read()

    values = F.struct(*VALUE_COLUMNS)
    kept_row_id = F.col("kept_row_id")
    kept_rows = history.select(
        *COUNTRY_YEAR, F.col("row_id").alias("kept_row_id"), values.alias("kept_values")
    )
    outcome = (
        F.when(F.col(COUNTRY_CODE).isNull() | F.col("year").isNull(), "no_key")
        .when(kept_row_id.isNull(), "unknown_country")
        .when(values.eqNullSafe(F.col("kept_values")), "duplicate")
        .otherwise("conflict")
    )
    dropped_rows = lookup(bronze, kept_rows, COUNTRY_YEAR).where(
        ~kept_row_id.eqNullSafe(F.col("row_id"))
    )
    rejected = dropped_rows.select(
        *bronze.columns, outcome.alias("outcome"), kept_row_id
    )
    quarantine = (
        warehouse.table(BRONZE, "country_history_quarantine").overwrite(rejected).read()
    )

    columns = ["row_id", *COUNTRY_YEAR, "outcome", "kept_row_id"]
    accepted = history.withColumns(
        {"outcome": F.lit("kept"), "kept_row_id": F.col("row_id")}
    )
    return accepted.select(columns).unionByName(quarantine.select(columns))


def history_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected bronze rows into the history table, followed by the latest indicator releases.

    Only changed rows are written, years are never deleted, and a withdrawn value never overwrites a stored
    one. ``action`` records the effect of this run's releases on the row: ``inserted``, ``updated`` or ``unchanged``.
    """
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    areas = inputs.read("areas")
    table = warehouse.keyed_table(
        SILVER, "country_history", COUNTRY_YEAR, buckets=get_history_bucket_spec(inputs)
    )
    releases = pivot_latest_indicators(inputs.read("indicator_observations"))
    bronze = join_countries(
        deduplicate_history(inputs.read("country_bronze"), ["row_id", *VALUE_COLUMNS]),
        areas,
    )
    # Store a hash of the source bronze row so that later runs do not merge the same row again.
    row_hash = F.xxhash64("row_id", *VALUE_COLUMNS, *map(F.isnull, VALUE_COLUMNS))
    bronze = bronze.withColumn(_BRONZE_HASH, row_hash).drop("row_id")

    with warehouse.exclusive("history_upsert"):
        changes = (
            bronze.join(table.read(), [*COUNTRY_YEAR, _BRONZE_HASH], "left_anti")
            if table.exists()
            else bronze
        )
        table.upsert(changes.select(bronze.columns))
        table.upsert(
            join_countries(_compute_history_upserts(table.read(), releases), areas)
        )
        return table.read_with_action().drop(_BRONZE_HASH)


def _compute_history_upserts(history: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the history rows that the releases insert or update, with their merged values."""
    indicator_columns = INDICATOR_COLUMNS.values()
    released = releases.select(
        *COUNTRY_YEAR, F.struct(*indicator_columns).alias("released")
    )
    merged_columns = [
        F.coalesce(f"released.{column}", column).alias(column)
        for column in indicator_columns
    ]
    return (
        released.join(history, list(COUNTRY_YEAR), "left")
        .where(~F.struct(*merged_columns).eqNullSafe(F.struct(*indicator_columns)))
        .select(*COUNTRY_YEAR, *WAGES, *merged_columns, _BRONZE_HASH)
    )


def country_selective_rewrite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_new_year: int = DEFAULT_LATEST_YEAR,
) -> DataFrame:
    """Overwrite the stored history only for countries with data for ``first_new_year`` or later.

    A new table first gets an initial load of all earlier years (``load_no`` 1). The overwrite (``load_no``
    2) neither reads nor writes the stored data of other countries.
    """
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    bronze = inputs.read("country_bronze")
    areas = inputs.read("areas")
    table = warehouse.keyed_table(
        SILVER, "country_store", [COUNTRY_CODE], buckets=get_history_bucket_spec(inputs)
    )
    is_new = F.col("year") >= first_new_year

    def build_histories(df: DataFrame, load_no: int) -> DataFrame:
        country_years = get_country_years(df, areas, "country_name")
        return country_years.select(
            *COUNTRY_YEAR,
            "country_name",
            *VALUE_COLUMNS,
            F.lit(load_no).alias("load_no"),
        )

    with warehouse.exclusive("country_selective_rewrite"):
        if not table.exists():
            table.upsert(build_histories(bronze.where(~is_new), load_no=1))
        updated_countries = bronze.where(is_new).select(COUNTRY_CODE).distinct()
        table.upsert(
            build_histories(bronze, load_no=2).join(
                updated_countries, COUNTRY_CODE, "left_semi"
            )
        )
        return table.read()


def history_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_HISTORY_YEAR,
    last_year: int = DEFAULT_LATEST_YEAR,
) -> DataFrame:
    """Backfill a range of history years from the release archives, leaving other year partitions unchanged.

    Every country gets a row for every year in the range, even if it has no data.
    """
    if first_year > last_year:
        raise ValueError(f"first_year {first_year} is after last_year {last_year}")
    inputs = InputTables(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    areas = inputs.read("areas")
    in_range = F.col("year").between(first_year, last_year)
    indicators = inputs.read("indicator_observations").where(in_range)
    wages = _get_latest_total_wages_usd(
        inputs.read("wage_observations").where(in_range),
        get_preferred_rates(indicators, areas),
    )

    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    history = (
        select_countries(areas)
        .withColumn("year", years)
        .join(wages, list(COUNTRY_YEAR), "left")
        .join(pivot_latest_indicators(indicators), list(COUNTRY_YEAR), "left")
    )
    with warehouse.exclusive("history_backfill"):
        return (
            warehouse.table(SILVER, "archive_history")
            .overwrite_partitions(history, "year")
            .read()
        )


def _get_latest_total_wages_usd(observations: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest minimum and average wage in USD per country code and year, for both sexes combined."""
    totals = (
        filter_annual_wages(observations)
        .where(F.col("sex") == "TOTAL")
        .withColumnRenamed("ref_area", COUNTRY_CODE)
    )
    latest_wages = get_latest_records(
        totals, [*COUNTRY_YEAR, "metric"], RELEASE_ORDER, ["obs_value", "unit_measure"]
    )
    usd_aggs = [
        F.max(F.when(F.col("metric") == wage, convert_to_dollars("obs_value"))).alias(
            wage
        )
        for wage in WAGES
    ]
    return (
        attach_rates(latest_wages, rates, "inner").groupBy(*COUNTRY_YEAR).agg(*usd_aggs)
    )
