"""Detect values in the release archives that are more likely data errors than real economic changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE, EXCHANGE_RATE, INDICATOR_COLUMNS
from numeraire.functions.codes import strip_suffix
from numeraire.functions.money import percent_change
from numeraire.locations import materialize
from numeraire.operators.breaks import (
    detect_level_shifts,
    collect_series_points,
    detect_unit_changes,
)
from numeraire.operators.clipping import clip_outliers
from numeraire.operators.releases import (
    INDICATOR_SERIES,
    filter_releases_with_area_code,
    pivot_latest_indicators,
    get_latest_indicators,
    get_latest_wages,
)
from numeraire.operators.series import lead_one_year, lag_one_year
from numeraire.plans.indicators import INDICATOR_KEY_COLUMNS
from numeraire.sources.tables import InputTables

GDP_METRICS = ("gdp_ppp", "gdp_ppp_per_capita")

# Minimum shift factors that count as a series break. Minimum wages are set by policy and can legitimately
# jump, but only upwards. A balance is the difference of two large flows and can legitimately change many-fold.
MIN_BREAK_FACTOR = 1.25
MINIMUM_WAGE_RISE_THRESHOLD = 3.0
MIN_BALANCE_BREAK_FACTOR = 30.0

# A shift factor within this log10 distance of a power of ten suggests a unit change.
UNIT_TOLERANCE = 0.06


def _read_positive_indicators(
    spark: SparkSession, input_dir: str, metrics: tuple[str, ...]
) -> DataFrame:
    observations = InputTables(spark, input_dir).read("indicator_observations")
    return get_latest_indicators(observations, metrics).where(F.col("obs_value") > 0)


def indicator_spikes(
    spark: SparkSession, input_dir: str, factor: float = 10.0
) -> DataFrame:
    """Find likely unit errors: values at least ``factor`` times higher or lower than both adjacent years."""
    value = F.col("obs_value")
    previous_value = F.col("previous_value")
    next_value = F.col("next_value")
    is_spike = (value >= factor * previous_value) & (value >= factor * next_value)
    is_dip = (previous_value >= factor * value) & (next_value >= factor * value)
    return (
        _read_positive_indicators(spark, input_dir, (*GDP_METRICS, EXCHANGE_RATE))
        .select(
            *INDICATOR_KEY_COLUMNS,
            value,
            lag_one_year(value, INDICATOR_SERIES).alias("previous_value"),
            lead_one_year(value, INDICATOR_SERIES).alias("next_value"),
        )
        .where(is_spike | is_dip)
        .withColumns(
            {
                "direction": F.when(is_spike, "up").otherwise("down"),
                "expected_value": F.sqrt(previous_value * next_value),
            }
        )
    )


def implied_population_jumps(
    spark: SparkSession, input_dir: str, factor: float = 1.5
) -> DataFrame:
    """Find years in which the implied population (GDP / GDP per capita) changed by ``factor`` or more.

    Unlike spike detection, this does not need the following year, so it also catches unit errors in the
    year about to be published. ``suspect_metric`` is the metric with the larger relative change.
    """
    gdp_col, per_capita_col = (INDICATOR_COLUMNS[metric] for metric in GDP_METRICS)
    observations = filter_releases_with_area_code(
        InputTables(spark, input_dir).read("indicator_observations"), GDP_METRICS
    )
    annual_gdp = pivot_latest_indicators(observations).where(
        (F.col(gdp_col) > 0) & (F.col(per_capita_col) > 0)
    )

    def abs_log_change(column: str) -> Column:
        return F.abs(F.log(F.col(column) / lag_one_year(column, [COUNTRY_CODE])))

    population = F.col("population")
    previous = F.col("previous_population")
    population_yoy = annual_gdp.withColumn(
        "population", F.col(gdp_col) / F.col(per_capita_col)
    ).select(
        F.col(COUNTRY_CODE).alias("area_code"),
        "year",
        population,
        lag_one_year(population, [COUNTRY_CODE]).alias("previous_population"),
        F.when(abs_log_change(gdp_col) >= abs_log_change(per_capita_col), "gdp_ppp")
        .otherwise("gdp_ppp_per_capita")
        .alias("suspect_metric"),
    )
    return population_yoy.where(
        (population >= factor * previous) | (previous >= factor * population)
    )


def growth_outlier_clipping(
    spark: SparkSession, input_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Estimate plausible bounds for annual growth per metric and year using iterative sigma clipping."""
    log_growth = F.log(F.col("obs_value") / lag_one_year("obs_value", INDICATOR_SERIES))
    growth_rates = (
        _read_positive_indicators(spark, input_dir, GDP_METRICS)
        .withColumn("growth", log_growth)
        .dropna(subset="growth")
    )
    mean = F.col("mean")
    margin = deviations * F.col("deviation")
    return clip_outliers(growth_rates, ["metric", "year"], "growth", deviations).select(
        "metric",
        "year",
        F.col("size").alias("area_count"),
        F.col("kept").alias("kept_count"),
        F.col("passes").alias("rounds"),
        F.exp(mean).alias("typical_factor"),
        F.exp(mean - margin).alias("low_factor"),
        F.exp(mean + margin).alias("high_factor"),
    )


def series_break_detection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect permanent level shifts in indicator and wage series that would appear as spurious growth.

    ``percentage_change`` is the change that would be published. Dividing the values from ``year`` onwards by
    ``shift_factor`` splices the series. A break is not ``confirmed`` while either side has only one
    observation, as in the latest year. ``likely_cause`` is a heuristic: ``sign_change`` if the two values have
    different signs; ``currency_change`` if the break is in an exchange rate or a wage series switches currency;
    ``unit_change`` if it switches unit or the factor is near a power of ten; otherwise ``rebasing``.
    """
    inputs = InputTables(spark, input_dir)
    wages = get_latest_wages(inputs.read("wage_observations")).withColumnRenamed(
        "ref_area", "area_code"
    )
    observations = get_latest_indicators(
        inputs.read("indicator_observations")
    ).unionByName(wages, allowMissingColumns=True)
    series = materialize(
        collect_series_points(
            observations, [*INDICATOR_SERIES, "unit_measure", "sex"], "obs_value"
        )
    )

    metric = F.col("metric")
    unit = F.col("unit_measure")
    log_shift = F.log10("shift_factor")
    min_fall = F.when(
        metric == "current_account_balance", MIN_BALANCE_BREAK_FACTOR
    ).otherwise(MIN_BREAK_FACTOR)
    min_rise = F.when(metric == "minimum_wage", MINIMUM_WAGE_RISE_THRESHOLD).otherwise(
        min_fall
    )
    level_shifts = detect_level_shifts(series, min_rise, min_fall).withColumn(
        "previous_unit", unit
    )
    cause = (
        F.when(F.signum("point.value") != F.signum("previous.value"), "sign_change")
        .when(
            (metric == EXCHANGE_RATE)
            | (strip_suffix(unit) != strip_suffix("previous_unit")),
            "currency_change",
        )
        .when(
            (unit != F.col("previous_unit"))
            | (F.abs(log_shift - F.rint(log_shift)) <= UNIT_TOLERANCE),
            "unit_change",
        )
        .otherwise("rebasing")
    )
    return level_shifts.unionByName(detect_unit_changes(series, "unit_measure")).select(
        metric,
        "area_code",
        unit,
        "sex",
        "point.year",
        F.col("previous.year").alias("previous_year"),
        "previous_unit",
        F.col("point.value").alias("obs_value"),
        F.col("previous.value").alias("previous_value"),
        percent_change("point.value", "previous.value").alias("percentage_change"),
        "shift_factor",
        "confirmed",
        cause.alias("likely_cause"),
    )
