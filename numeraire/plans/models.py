"""Statistical models of the country histories: trends, fixed effects, peers, clustering and wage imputation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, DEFAULT_LATEST_YEAR, LEVEL_METRICS
from numeraire.functions.money import finite_or_null, positive_or_null, convert_to_gold
from numeraire.locations import materialize
from numeraire.operators.clusters import with_clusters
from numeraire.operators.countries import (
    COUNTRY_SERIES,
    COUNTRY_YEAR,
    get_country_series,
    deduplicate_history,
    join_countries,
)
from numeraire.operators.effects import with_two_way_fit
from numeraire.operators.gold import get_positive_prices, kilogram_price_for_year
from numeraire.operators.neighbours import find_nearest_neighbours
from numeraire.plans.trends import build_positive_gold_series
from numeraire.sources.tables import InputTables

MIN_TREND_YEARS = 5
PROFILE_METRICS = ("gdp_ppp", "gdp_ppp_per_capita", "average_wage")

# A value that differs from its country's median by at least this factor is treated as a unit error.
UNIT_ERROR_LOG_THRESHOLD = math.log(30)


def _compute_log_gold_levels(
    inputs: InputTables, metrics: tuple[str, ...]
) -> DataFrame:
    return (
        build_positive_gold_series(inputs, metrics)
        .withColumn("level", finite_or_null(F.log("gold_kg")))
        .dropna(subset="level")
    )


def gold_trend_nowcast(
    spark: SparkSession, input_dir: str, target_year: int = DEFAULT_LATEST_YEAR + 1
) -> DataFrame:
    """Estimate wages and GDP for a year not yet reported by extrapolating each series' exponential trend."""
    inputs = InputTables(spark, input_dir)
    log_dollars = F.log("dollars")
    year_offset = F.col("year") - target_year
    price = kilogram_price_for_year(
        get_positive_prices(inputs.read("gold_prices")), target_year
    )
    return (
        get_country_series(
            inputs.read("country_bronze"), inputs.read("areas"), LEVEL_METRICS
        )
        .where(F.col("dollars") > 0)
        .groupBy(*COUNTRY_SERIES)
        .agg(
            F.count("*").alias("year_count"),
            F.exp(F.regr_slope(log_dollars, year_offset)).alias("trend_factor"),
            F.exp(F.regr_intercept(log_dollars, year_offset)).alias(
                "predicted_dollars"
            ),
        )
        .where(F.col("year_count") >= MIN_TREND_YEARS)
        .withColumn("predicted_gold_kg", convert_to_gold("predicted_dollars", price))
    )


def country_year_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each value in gold with its fitted value from a country and year fixed effects model."""
    fitted = with_two_way_fit(
        _compute_log_gold_levels(InputTables(spark, input_dir), LEVEL_METRICS), "level"
    )
    return fitted.select(
        "metric",
        *COUNTRY_YEAR,
        "gold_kg",
        F.exp("fitted").alias("fitted_gold_kg"),
        F.exp(F.col("level") - F.col("fitted")).alias("deviation_ratio"),
    )


def country_peers(spark: SparkSession, input_dir: str, peers: int = 5) -> DataFrame:
    """Find each country's nearest neighbours by the mean log of GDP, GDP per capita and average wage in gold."""
    means = [
        F.avg(F.when(F.col("metric") == metric, F.col("level"))).alias(metric)
        for metric in PROFILE_METRICS
    ]
    profiles = (
        _compute_log_gold_levels(InputTables(spark, input_dir), PROFILE_METRICS)
        .groupBy(COUNTRY_CODE)
        .agg(*means)
        .dropna()
    )
    neighbours = find_nearest_neighbours(profiles, COUNTRY_CODE, PROFILE_METRICS, peers)
    return neighbours.withColumnsRenamed(
        {"rank": "peer_rank", "neighbour": "peer_code"}
    )


def country_growth_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster countries by the level and annual growth of their GDP per capita in gold."""
    features = (
        _compute_log_gold_levels(InputTables(spark, input_dir), ("gdp_ppp_per_capita",))
        .groupBy(COUNTRY_CODE)
        .agg(
            F.avg("level").alias("log_level"),
            F.exp(F.regr_slope("level", "year")).alias("growth_factor"),
            F.count("*").alias("year_count"),
        )
        .where(F.col("year_count") >= MIN_TREND_YEARS)
        .drop("year_count")
    )
    return with_clusters(
        features, COUNTRY_CODE, ["log_level", "growth_factor"], clusters
    )


def wage_imputation_model(
    spark: SparkSession, input_dir: str, last_training_year: int = 2018
) -> DataFrame:
    """Predict the average wage for each country and year from GDP per capita.

    The model is a pooled log-log regression with a random intercept per country, which is shrunk
    further towards zero for countries with fewer observations. Wages after ``last_training_year``
    are held out, so the ``test`` rows indicate the accuracy of the predictions for the ``missing`` rows.
    """
    inputs = InputTables(spark, input_dir)
    wage = F.col("average_wage")
    history = deduplicate_history(
        inputs.read("country_bronze"), ["average_wage", "gdp_ppp_per_capita_dollars"]
    )
    role = (
        F.when(wage.isNull(), "missing")
        .when(F.col("year") <= last_training_year, "train")
        .otherwise("test")
    )
    labelled = (
        join_countries(history, inputs.read("areas"))
        .where(F.col("gdp_ppp_per_capita_dollars") > 0)
        .withColumn("average_wage", positive_or_null(wage))
        .withColumn("row_role", role)
    )
    features = materialize(_add_clean_log_columns(labelled))

    intercept, slope = _fit_linear_regression(features)
    pooled_fit = intercept + slope * F.col("log_income")
    residual = F.col("log_wage") - pooled_fit
    window = Window.partitionBy(COUNTRY_CODE)
    prior_strength = _estimate_prior_strength(
        features.select(COUNTRY_CODE, residual.alias("residual"))
    )
    country_effect = F.try_divide(
        F.sum(residual).over(window), F.count(residual).over(window) + prior_strength
    )
    # Round because the last digits depend on summation order; clamp so that exp() stays positive and finite.
    log_prediction = F.greatest(
        F.least(F.round(pooled_fit + F.zeroifnull(country_effect), 8), F.lit(700)),
        F.lit(-700),
    )
    return features.select(
        *COUNTRY_YEAR, "row_role", wage, F.exp(log_prediction).alias("predicted_wage")
    )


def _add_clean_log_columns(df: DataFrame) -> DataFrame:
    """Add ``log_income`` (unit errors replaced by the country median) and ``log_wage`` (valid training rows only)."""
    window = Window.partitionBy(COUNTRY_CODE)
    income = F.log("gdp_ppp_per_capita_dollars")
    wage = F.when(F.col("row_role") == "train", F.log("average_wage"))
    median_income = F.col("usual_income")
    median_wage = F.col("usual_wage")
    is_valid_income = F.abs(income - median_income) < UNIT_ERROR_LOG_THRESHOLD
    return (
        df.withColumns(
            {
                "usual_income": F.median(income).over(window),
                "usual_wage": F.median(wage).over(window),
            }
        )
        .withColumn(
            "log_income", F.when(is_valid_income, income).otherwise(median_income)
        )
        .withColumn(
            "log_wage",
            F.when(
                is_valid_income
                & (F.abs(wage - median_wage) < UNIT_ERROR_LOG_THRESHOLD),
                wage,
            ),
        )
        .drop(median_income, median_wage)
    )


def _fit_linear_regression(df: DataFrame) -> tuple[float, float]:
    """Return the pooled intercept and slope. With too few rows, assume wage is proportional to income."""
    wage = F.col("log_wage")
    income = F.col("log_income")
    intercept = F.coalesce(
        F.regr_intercept(wage, income), F.avg(wage - income), F.lit(0.0)
    )
    slope = F.coalesce(F.regr_slope(wage, income), F.lit(1.0))
    return tuple(df.agg(F.round(intercept, 8), F.round(slope, 8)).first())


def _estimate_prior_strength(residuals: DataFrame) -> float:
    """Estimate the number of observed years at which a country's mean residual is shrunk by half.

    This is the ratio of within-country variance to between-country variance.
    """
    country_stats = (
        residuals.dropna()
        .groupBy(COUNTRY_CODE)
        .agg(
            F.avg("residual").alias("mean"),
            F.var_samp("residual").alias("variance"),
            F.count("*").alias("years"),
        )
    )
    within_variance = F.zeroifnull(F.avg("variance"))
    between_variance = F.avg(F.col("mean") ** 2) - within_variance * F.avg(
        1 / F.col("years")
    )
    (ratio,) = country_stats.agg(
        F.round(within_variance / positive_or_null(between_variance), 6)
    ).first()
    return math.inf if ratio is None else ratio
