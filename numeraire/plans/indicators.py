"""Analyses of the full indicator archive: year-over-year changes, revisions and release timeliness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    DEFAULT_LATEST_YEAR,
    INDICATORS,
    PUBLISHING_LAG,
    RUN_DAY,
    RUN_MONTH,
)
from numeraire.functions.money import convert_to_gold, percent_growth
from numeraire.operators.gold import (
    attach_prices,
    kilogram_price_for_year,
    get_yearly_prices,
)
from numeraire.operators.newest import RELEASE_ORDER, latest_struct, aggregate_by_key
from numeraire.operators.ordered import find_value_runs
from numeraire.operators.releases import (
    INDICATOR_OBSERVATION_KEY,
    INDICATOR_SERIES,
    filter_annual_wages,
    filter_releases_with_area_code,
    get_latest_indicators,
)
from numeraire.operators.series import lag_one_year, compute_year_over_year
from numeraire.sources.tables import InputTables

INDICATOR_KEY_COLUMNS = ("metric", "area_code", "year")
YOY_COLUMNS = (
    *INDICATOR_KEY_COLUMNS,
    "latest_value",
    "previous_value",
    "percentage_change",
)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def indicator_yoy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each latest indicator value with the value exactly one year earlier and the percent change."""
    observations = get_latest_indicators(
        InputTables(spark, input_dir).read("indicator_observations")
    )
    return compute_year_over_year(observations, INDICATOR_SERIES).select(*YOY_COLUMNS)


def indicator_gold_by_year(
    spark: SparkSession, input_dir: str, pinned_year: int = DEFAULT_LATEST_YEAR
) -> DataFrame:
    """Convert all indicator values to gold, at both their own year's price and the ``pinned_year`` price."""
    inputs = InputTables(spark, input_dir)
    prices = get_yearly_prices(inputs.read("gold_prices"))
    # Filter out years without a price row before any shuffle. Join the prices only after repartitioning
    # by series, so that each row is shuffled with one amount column instead of four.
    releases = attach_prices(inputs.read("indicator_observations"), prices, "left_semi")
    observations = get_latest_indicators(releases, INDICATORS).where(
        F.col("obs_value").isNotNull()
    )
    converted = attach_prices(
        observations.repartition(*INDICATOR_SERIES), prices
    ).select(
        *INDICATOR_KEY_COLUMNS,
        F.col("obs_value").alias("dollars"),
        convert_to_gold("obs_value").alias("gold_kg"),
        convert_to_gold("obs_value", "usd_per_oz").alias("gold_t_oz"),
        convert_to_gold(
            "obs_value", kilogram_price_for_year(prices, pinned_year)
        ).alias("pinned_gold_kg"),
    )
    change = percent_growth("gold_kg", lag_one_year("gold_kg", INDICATOR_SERIES))
    return converted.withColumn("percentage_change_in_gold", change)


def indicator_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the version history of each indicator observation with validity dates (SCD Type 2).

    A release that repeats the previous value does not start a new version.
    """
    releases = filter_releases_with_area_code(
        InputTables(spark, input_dir).read("indicator_observations")
    )
    deduplicated = releases.select(
        *INDICATOR_OBSERVATION_KEY, *RELEASE_ORDER, "obs_value"
    ).distinct()
    return find_value_runs(
        deduplicated, INDICATOR_OBSERVATION_KEY, RELEASE_ORDER, "obs_value"
    ).select(
        *INDICATOR_KEY_COLUMNS,
        F.col("run_no").cast("int").alias("version_no"),
        "obs_value",
        F.col("length").alias("release_count"),
        F.to_date("start.published_at").alias("valid_from"),
        F.to_date("next_start.published_at").alias("valid_to"),
    )


def _run_start_timestamp(year_offset: int) -> Column:
    """Return the start timestamp of the run ``year_offset`` years after the row's ``year``."""
    return F.make_date(
        F.col("year") + year_offset, F.lit(RUN_MONTH), F.lit(RUN_DAY)
    ).cast("timestamp_ntz")


def indicator_as_of_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each observation's value as of the run that published its year with its latest value."""
    was_known = F.col("loaded_at") <= _run_start_timestamp(PUBLISHING_LAG)
    as_of_value = F.col("known.obs_value")
    latest_value = F.col("current.obs_value")
    observations = aggregate_by_key(
        filter_releases_with_area_code(
            InputTables(spark, input_dir).read("indicator_observations")
        ).withColumn("was_known", was_known),
        INDICATOR_OBSERVATION_KEY,
        latest_struct(RELEASE_ORDER, ["obs_value"], F.col("was_known")).alias("known"),
        latest_struct(RELEASE_ORDER, ["obs_value"]).alias("current"),
    )
    return observations.where(F.col("known").isNotNull()).select(
        *INDICATOR_KEY_COLUMNS,
        (F.col("year") + PUBLISHING_LAG).alias("run_year"),
        as_of_value.alias("value_then"),
        latest_value.alias("value_now"),
        (~as_of_value.eqNullSafe(latest_value)).alias("revised"),
    )


def release_timeliness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per metric and year, the areas that had reported by the runs one and two years later."""
    inputs = InputTables(spark, input_dir)
    columns = [*INDICATOR_OBSERVATION_KEY, "obs_value", "loaded_at"]
    wages = filter_annual_wages(inputs.read("wage_observations")).withColumnRenamed(
        "ref_area", "area_code"
    )
    releases = (
        inputs.read("indicator_observations")
        .select(columns)
        .unionByName(wages.select(columns))
    )

    arrival = F.col("arrival")
    lag_days = F.datediff(arrival, F.make_date("year", F.lit(12), F.lit(31)))
    return (
        filter_releases_with_area_code(releases)
        .where(F.col("obs_value").isNotNull())
        .groupBy(*INDICATOR_OBSERVATION_KEY)
        .agg(F.min("loaded_at").alias("arrival"))
        .groupBy("metric", "year")
        .agg(
            F.count("*").alias("area_count"),
            F.count_if(arrival <= _run_start_timestamp(1)).alias("ready_after_one"),
            F.count_if(arrival <= _run_start_timestamp(2)).alias("ready_after_two"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def approx_reporting_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct area and observation counts for each indicator, per publication year and overall.

    A single scan builds HyperLogLog sketches per year; the overall counts come from their union.
    """
    releases = filter_releases_with_area_code(
        InputTables(spark, input_dir).read("indicator_observations")
    )
    sketches = (
        releases.where(F.col("obs_value").isNotNull())
        .groupBy("metric", F.year("published_at").alias("published_in"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("area_code"), SKETCH_PRECISION).alias("areas"),
            F.hll_sketch_agg(F.xxhash64("area_code", "year"), SKETCH_PRECISION).alias(
                "figures"
            ),
        )
    )
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(F.col("published_in").cast("string"), F.lit("all"))),
        )
        .groupBy("metric", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("area_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("figures")).alias("figure_estimate"),
        )
    )
