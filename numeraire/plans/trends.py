"""Cross-country comparisons and time series trends, measured in gold.

All jobs read the bronze history. Unless noted otherwise, missing values and years without a positive
gold price are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from numeraire.domain import (
    COUNTRY_CODE,
    DEFAULT_LATEST_YEAR,
    HISTORY_COLUMNS,
    LEVEL_METRICS,
    METRICS,
)
from numeraire.functions.money import convert_to_gold
from numeraire.operators.countries import (
    COUNTRY_SERIES,
    COUNTRY_YEAR,
    select_countries,
    get_country_series,
    deduplicate_history,
)
from numeraire.operators.gold import (
    attach_prices,
    get_positive_prices,
    convert_series_to_gold,
)
from numeraire.operators.ordered import rank_within
from numeraire.operators.series import (
    year_ordered_window,
    full_series_window,
    lag_one_year,
)
from numeraire.sources.tables import InputTables

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

MOVING_MEAN_YEARS = 5


def build_gold_series(
    inputs: InputTables, metrics: Sequence[str] = METRICS, together: bool = True
) -> DataFrame:
    """Return the result of ``get_country_series`` with a ``gold_kg`` column added."""
    series = get_country_series(
        inputs.read("country_bronze"), inputs.read("areas"), metrics, together=together
    )
    return convert_series_to_gold(series, inputs.read("gold_prices"))


def build_positive_gold_series(
    inputs: InputTables, metrics: Sequence[str] = LEVEL_METRICS
) -> DataFrame:
    """Filter ``build_gold_series`` to positive values, so that ratios and logarithms are defined."""
    return build_gold_series(inputs, metrics).where(F.col("dollars") > 0)


def gold_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank countries per metric and year in descending order, with the year-over-year change in rank."""
    inputs = InputTables(spark, input_dir)
    metrics = F.lit(list(METRICS))
    series = build_gold_series(inputs, together=False).withColumn(
        "largest_first", -F.col("dollars")
    )
    # Each row is shuffled twice, for the rank and for the one-year lag. To reduce shuffle size, keep only one
    # amount and the metric's index, then restore the metric name and gold weight afterwards.
    metric_index = F.array_position(metrics, F.col("metric")).cast("int")
    projected = series.select(
        *COUNTRY_YEAR, metric_index.alias("metric_no"), "largest_first"
    )
    ranked = rank_within(
        projected, ["year", "metric_no"], "largest_first", identity=COUNTRY_YEAR
    )
    rank_changes = ranked.withColumn(
        "places_gained",
        lag_one_year("rank", [COUNTRY_CODE, "metric_no"]) - F.col("rank"),
    )
    return convert_series_to_gold(
        rank_changes.withColumn("dollars", -F.col("largest_first")),
        inputs.read("gold_prices"),
    ).select(
        F.element_at(metrics, F.col("metric_no")).alias("metric"),
        "year",
        COUNTRY_CODE,
        "gold_kg",
        F.col("rank").alias("gold_rank"),
        F.col("group_size").alias("country_count"),
        "places_gained",
    )


def approx_gold_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of gold values across countries, per metric and year."""
    quantiles = F.percentile_approx(
        "gold_kg", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        build_gold_series(InputTables(spark, input_dir), together=False)
        .groupBy("metric", "year")
        .agg(
            F.count("*").alias("country_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def gold_index_rebased(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebase wages and output to start at 100, in dollars and gold, with a five-year moving average in gold."""
    year_window = year_ordered_window(COUNTRY_SERIES)

    def rebase(column: str) -> Column:
        return F.try_divide(column, F.first(column).over(year_window)) * 100

    indices = build_positive_gold_series(InputTables(spark, input_dir)).select(
        *COUNTRY_SERIES,
        "year",
        F.first("year").over(year_window).alias("base_year"),
        rebase("dollars").alias("dollar_index"),
        rebase("gold_kg").alias("gold_index"),
    )
    return indices.withColumn(
        "gold_index_5y",
        F.avg("gold_index").over(year_window.rangeBetween(1 - MOVING_MEAN_YEARS, 0)),
    )


def gold_long_run_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute compound annual growth of wages and output from the first year to the last, in dollars and gold."""

    def compute_growth_factor(column: str) -> Column:
        total_growth = F.try_divide(F.max_by(column, "year"), F.min_by(column, "year"))
        return F.pow(
            total_growth, F.try_divide(F.lit(1), F.max("year") - F.min("year"))
        )

    return (
        build_positive_gold_series(InputTables(spark, input_dir))
        .groupBy(*COUNTRY_SERIES)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("year_count"),
            compute_growth_factor("dollars").alias("dollar_growth_factor"),
            compute_growth_factor("gold_kg").alias("gold_growth_factor"),
        )
        .where(F.col("year_count") >= 2)
    )


def gold_drawdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the maximum drawdown in gold and the recovery year for each wage and output series."""
    year = F.col("year")
    gold_kg = F.col("gold_kg")
    peak = F.col("peak")
    trough = F.col("trough")
    cumulative_window = year_ordered_window(COUNTRY_SERIES).rowsBetween(
        Window.unboundedPreceding, 0
    )
    drawdown = F.struct(F.try_divide(gold_kg, peak).alias("share"), year, peak)
    at_or_above_peak = gold_kg >= trough["peak"]
    return (
        build_positive_gold_series(InputTables(spark, input_dir))
        .withColumn("peak", F.max(gold_kg).over(cumulative_window))
        .withColumn("trough", F.min(drawdown).over(full_series_window(COUNTRY_SERIES)))
        .where((trough["share"] < 1) & at_or_above_peak)
        .groupBy(*COUNTRY_SERIES)
        .agg(
            F.min(year).alias("peak_year"),
            F.max(trough["peak"]).alias("peak_gold_kg"),
            F.max(trough["year"]).alias("trough_year"),
            F.max(trough["share"]).alias("remaining_share"),
            F.min(F.when(year > trough["year"], year)).alias("recovery_year"),
        )
    )


def latest_known_values(
    spark: SparkSession, input_dir: str, latest_year: int = DEFAULT_LATEST_YEAR
) -> DataFrame:
    """Return each country's latest non-null value per metric and its age in years, or null if there is none."""
    inputs = InputTables(spark, input_dir)
    year = F.col("year")
    prices = get_positive_prices(inputs.read("gold_prices"))
    history = attach_prices(
        deduplicate_history(inputs.read("country_bronze").where(year <= latest_year)),
        prices,
    )

    def get_latest_non_null(column: str) -> Column:
        observed_year = F.when(F.isnotnull(column), year)
        fields = {
            "year": year,
            "dollars": F.col(column),
            "gold_kg": convert_to_gold(column),
        }
        return F.struct(
            *(
                F.max_by(expr, observed_year).alias(name)
                for name, expr in fields.items()
            )
        )

    latest_by_country = history.groupBy(COUNTRY_CODE).agg(
        *(
            get_latest_non_null(column).alias(name)
            for name, column in HISTORY_COLUMNS.items()
        )
    )
    return (
        select_countries(inputs.read("areas"))
        .join(latest_by_country, COUNTRY_CODE, "left")
        .unpivot(COUNTRY_CODE, METRICS, "metric", "latest")
        .select(*COUNTRY_SERIES, "latest.*")
        .withColumn("years_behind", latest_year - year)
    )


def history_interpolated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill interior gaps in each series by linear interpolation in dollars, keeping years without a gold price."""
    inputs = InputTables(spark, input_dir)
    year_window = year_ordered_window(COUNTRY_SERIES)
    year = F.col("year")
    start_year = F.col("start")
    segments = get_country_series(
        inputs.read("country_bronze"), inputs.read("areas")
    ).select(
        *COUNTRY_SERIES,
        year.alias("start"),
        F.col("dollars").alias("known"),
        F.coalesce(F.lead(year).over(year_window) - year, F.lit(1)).alias("span"),
        (F.lead("dollars").over(year_window) - F.col("dollars")).alias("rise"),
    )
    interpolated_value = F.col("known") + F.col("rise") * (year - start_year) / F.col(
        "span"
    )
    filled = segments.withColumn(
        "year", F.explode(F.sequence(start_year, start_year + F.col("span") - 1))
    ).withColumns(
        {
            "dollars": F.when(year > start_year, interpolated_value).otherwise(
                F.col("known")
            ),
            "is_filled": year > start_year,
        }
    )
    gold_series = convert_series_to_gold(filled, inputs.read("gold_prices"), "left")
    return gold_series.select(*COUNTRY_SERIES, year, "dollars", "is_filled", "gold_kg")


def current_account_cumulative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each country's cumulative current account balance in gold and its surplus or deficit streak."""
    year, sign = F.col("year"), F.signum("dollars")
    cumulative_window = year_ordered_window([COUNTRY_CODE]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        build_gold_series(InputTables(spark, input_dir), ["current_account_balance"])
        .withColumn(
            "streak_start",
            F.when(~lag_one_year(sign, [COUNTRY_CODE]).eqNullSafe(sign), year),
        )
        .select(
            *COUNTRY_YEAR,
            F.col("gold_kg").alias("balance_gold_kg"),
            F.sum("gold_kg").over(cumulative_window).alias("cumulative_gold_kg"),
            (year - F.max("streak_start").over(cumulative_window) + 1).alias(
                "streak_years"
            ),
        )
    )
