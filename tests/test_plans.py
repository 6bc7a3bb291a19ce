"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import inspect
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE
from numeraire.jobs import JOBS
from numeraire.operators.countries import get_country_years
from numeraire.operators.fx import attach_rates
from numeraire.operators.releases import get_latest_indicators
from numeraire.plans.currencies import fx_by_currency
from numeraire.plans.indicators import indicator_gold_by_year, indicator_yoy
from numeraire.plans.silver import country_panel
from numeraire.plans.trends import gold_drawdown, gold_rankings
from numeraire.plans.wages import wage_usd, wage_yoy_by_series
from numeraire.sinks.snapshot import BucketSpec
from numeraire.sources.tables import InputTables
from tests.support import get_physical_plan, settings, get_shuffled_columns

# Exclude jobs that write tables, since their returned plan only reads the output back.
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_single_partition_shuffles_and_row_udfs(
    spark, small_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|Exchange SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize("job", [country_panel, wage_usd])
def test_area_and_rate_joins_respect_broadcast_threshold(spark, small_dir, job):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(job(spark, small_dir))


def test_metric_filter_is_pushed_down_and_responses_are_parsed_once(spark, small_dir):
    assert "EqualTo(metric,exchange_rate)" in get_physical_plan(
        fx_by_currency(spark, small_dir), "formatted"
    )
    assert get_physical_plan(fx_by_currency(spark, small_dir)).count("parseJson") == 1


def test_releases_are_column_pruned_and_partially_aggregated_before_shuffle(
    spark, small_dir
):
    before_first_shuffle = get_physical_plan(
        indicator_yoy(spark, small_dir)
    ).rpartition("Exchange")[2]
    assert "partial_max" in before_first_shuffle
    assert not re.findall("footnote|loaded_at", before_first_shuffle)


def test_indicators_are_clustered_by_metric_and_year_for_compression(spark, small_dir):
    indicators_df = get_latest_indicators(
        InputTables(spark, small_dir).read("indicator_observations")
    )
    rows = indicators_df.withColumn("task", F.spark_partition_id()).collect()
    cluster_keys = [(row.task, row.metric, row.year) for row in rows]
    assert (
        len(list(groupby(cluster_keys))) == len(set(cluster_keys)) < len(cluster_keys)
    )


def test_single_metric_and_year_is_distributed_across_partitions(spark):
    releases_df = spark.range(8000).selectExpr(
        "id AS obs_id",
        "id AS published_at",
        "string(id) AS area_code",
        "'gdp_ppp' AS metric",
        "2024 AS year",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indicators_df = get_latest_indicators(
            releases_df.withColumn("obs_value", F.lit(1.0))
        )
        rows = indicators_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 6


def test_indicators_are_filtered_to_priced_years_and_shuffled_before_gold_conversion(
    spark, small_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        converted_df = indicator_gold_by_year(spark, small_dir)
        shuffles = [
            columns
            for columns in get_shuffled_columns(converted_df)
            if "area_code" in columns
        ]
        assert shuffles[1:] == [{"area_code", "metric", "year", "obs_value"}]
        assert (
            "LeftSemi" in get_physical_plan(converted_df).partition("partial_max(")[2]
        )
        assert "In(metric" in get_physical_plan(converted_df, "formatted")


def test_wage_yoy_by_series_scans_wages_once(spark, small_dir):
    assert (
        get_physical_plan(wage_yoy_by_series(spark, small_dir)).count("FileScan") == 1
    )


def test_series_windows_and_aggregations_share_one_shuffle(spark, small_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)",
        get_physical_plan(gold_drawdown(spark, small_dir)),
    )
    assert shuffle_keys
    assert not [keys for keys in shuffle_keys if "metric" in keys]


def test_rankings_shuffle_one_value_column_and_no_metric_name(spark, small_dir):
    base_columns = {COUNTRY_CODE, "year", "metric_no", "largest_first"}
    shuffles = [
        columns
        for columns in get_shuffled_columns(gold_rankings(spark, small_dir))
        if COUNTRY_CODE in columns
    ]
    assert shuffles[-2:] == [base_columns, base_columns | {"rank", "group_size"}]


def test_bucketing_large_history_adds_no_shuffle(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "6000"}):
        history_df = get_country_years(
            inputs.read("country_bronze"), inputs.read("areas"), "country_name"
        )
        bucketed_df = BucketSpec.for_size(
            spark, COUNTRY_CODE, table_bytes=2**40
        ).arrange(history_df)
        assert get_physical_plan(bucketed_df).count("Exchange") == get_physical_plan(
            history_df
        ).count("Exchange")


def test_skewed_currency_triggers_aqe_skew_join(spark):
    currency = F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string"))
    wages_df = spark.range(60_000, numPartitions=8).select(
        currency.alias("unit_measure"),
        F.lit(2024).alias("year"),
        F.rand(1).alias("obs_value"),
    )
    rates_df = wages_df.groupBy(F.col("unit_measure").alias("currency"), "year").agg(
        F.max("obs_value").alias("rate")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = attach_rates(wages_df, rates_df)
        assert joined_df.toArrow()["exchange_rate"].null_count == 0
        assert "skew=true" in get_physical_plan(joined_df)
