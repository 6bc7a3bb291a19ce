"""Data quality reports on which rows the yearly job's expectations and filters drop, and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    AS_PUBLISHED,
    COUNTRY_CODE,
    DEFAULT_LATEST_YEAR,
    DEFAULT_RUN_YEAR,
    EXCLUDED_WAGE_AREAS,
    HISTORY_COLUMNS,
    INDICATOR_COLUMNS,
    INDICATORS,
    PUBLISHING_LAG,
    Conventions,
)
from numeraire.frames import union_all
from numeraire.functions.codes import strip_suffix
from numeraire.operators.countries import (
    COUNTRY_SERIES,
    COUNTRY_YEAR,
    select_countries,
    build_country_metric_grid,
    deduplicate_history,
    join_countries,
)
from numeraire.operators.expectations import (
    ALL_DATA_EXIST,
    INDICATOR_RULES,
    WAGE_RULE,
    Expectation,
    failed_rule_names,
    count_outcomes,
    passes_drop_rules,
)
from numeraire.operators.fx import attach_rates
from numeraire.operators.newest import (
    RELEASE_ORDER,
    latest_struct,
    latest_value_per_metric,
    aggregate_by_key,
)
from numeraire.operators.releases import (
    INDICATOR_SERIES,
    get_latest_indicators,
    get_latest_wages,
    select_history_releases,
)
from numeraire.operators.series import year_ordered_window, compute_year_over_year
from numeraire.plans.currencies import read_archive_rates
from numeraire.plans.indicators import INDICATOR_KEY_COLUMNS
from numeraire.plans.silver import landed_indicators, landed_wages
from numeraire.plans.wages import WAGE_KEY_COLUMNS
from numeraire.sinks.warehouse import REPORTS, SILVER, Warehouse
from numeraire.sources.tables import InputTables

# The stages a value can reach towards publication in a summary, ranked from worst to best.
COVERAGE_STATUSES = (
    "not_reported",
    "no_value",
    "no_previous_value",
    "no_rate",
    "excluded",
    "published",
)


def indicator_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the indicator expectations to all years; return the quarantined rows with their failed rules."""
    observations = get_latest_indicators(
        InputTables(spark, input_dir).read("indicator_observations"), INDICATORS
    )
    candidates = compute_year_over_year(observations, INDICATOR_SERIES).select(
        *INDICATOR_KEY_COLUMNS,
        "latest_value",
        "previous_value",
        failed_rule_names(INDICATOR_RULES).alias("failed_rules"),
    )
    return _quarantine_invalid_rows(
        Warehouse(spark, output_dir), "checked_indicators", candidates, INDICATOR_RULES
    )


def wage_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the wage expectation to all years; return the quarantined rows with a flag per failure reason."""
    inputs = InputTables(spark, input_dir)
    failure_flags = {
        "no_value": F.isnull("obs_value"),
        "no_rate": F.isnull("exchange_rate"),
        "excluded": F.col("ref_area").isin(*EXCLUDED_WAGE_AREAS),
    }
    wages = get_latest_wages(inputs.read("wage_observations"), "obs_id")
    candidates = attach_rates(wages, read_archive_rates(inputs)).withColumns(
        failure_flags
    )
    quarantined = _quarantine_invalid_rows(
        Warehouse(spark, output_dir), "checked_wages", candidates, [WAGE_RULE]
    )
    return quarantined.select("obs_id", *WAGE_KEY_COLUMNS, *failure_flags)


def _quarantine_invalid_rows(
    warehouse: Warehouse, name: str, candidates: DataFrame, rules: Sequence[Expectation]
) -> DataFrame:
    """Store the candidates under ``outcome=kept`` and ``outcome=quarantined``, and return the latter.

    One write fills both folders, so no row can end up in both or in neither. The counts per metric and
    rule go to the report of the same name.
    """
    outcome = F.when(passes_drop_rules(rules), "kept").otherwise("quarantined")
    stored = (
        warehouse.table(SILVER, name)
        .overwrite(candidates.withColumn("outcome", outcome), "outcome")
        .read()
    )
    warehouse.table(REPORTS, name).overwrite(
        count_outcomes(stored, rules, by=["metric"])
    )
    return stored.where(F.col("outcome") == "quarantined").drop("outcome")


def publication_coverage(
    spark: SparkSession,
    input_dir: str,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Report whether each country and metric appears in the run's summary, and the reason if it does not.

    For wages, the best status across a country's series is used, including its regional series.
    """
    inputs = InputTables(spark, input_dir)
    latest_year = run_year - PUBLISHING_LAG
    status_rank = COVERAGE_STATUSES.index
    indicator_rank = (
        F.when(passes_drop_rules(INDICATOR_RULES), status_rank("published"))
        .when(F.isnull("latest_value"), status_rank("no_value"))
        .otherwise(status_rank("no_previous_value"))
    )
    wage_rank = (
        F.when(WAGE_RULE.holds, status_rank("published"))
        .when(F.isnull("obs_value"), status_rank("no_value"))
        .when(F.isnull("exchange_rate"), status_rank("no_rate"))
        .otherwise(status_rank("excluded"))
    )
    indicators = landed_indicators(inputs, [latest_year - 1, latest_year]).withColumn(
        "progress", indicator_rank
    )
    wages = landed_wages(inputs, [latest_year], conventions).withColumns(
        {COUNTRY_CODE: strip_suffix("ref_area"), "progress": wage_rank}
    )
    best_ranks = (
        indicators.unionByName(wages, allowMissingColumns=True)
        .groupBy(*COUNTRY_SERIES)
        .agg(F.max("progress").alias("progress"))
    )
    status = F.get(
        F.lit(list(COVERAGE_STATUSES)),
        F.coalesce("progress", F.lit(status_rank("not_reported"))),
    )
    coverage = build_country_metric_grid(inputs.read("areas")).join(
        best_ranks, list(COUNTRY_SERIES), "left"
    )
    return coverage.select(*COUNTRY_SERIES, status.alias("status"))


def country_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per country, the history years with all five metrics and the missing values for each metric."""
    inputs = InputTables(spark, input_dir)
    is_complete = ALL_DATA_EXIST.holds
    counts = {
        "year_count": F.count("*"),
        "passed": F.count_if(is_complete),
        "failed": F.count_if(~is_complete),
        **{
            f"missing_{metric}": F.count_if(F.isnull(column))
            for metric, column in HISTORY_COLUMNS.items()
        },
    }
    stats = (
        deduplicate_history(inputs.read("country_bronze"))
        .groupBy(COUNTRY_CODE)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.when(is_complete, F.col("year"))).alias("last_complete_year"),
        )
    )
    return (
        select_countries(inputs.read("areas"))
        .join(stats, COUNTRY_CODE, "left")
        .fillna(0, subset=list(counts))
    )


def history_gaps(
    spark: SparkSession, input_dir: str, latest_year: int = DEFAULT_LATEST_YEAR
) -> DataFrame:
    """Return the ranges of missing years in each country's history, from its first year to ``latest_year``."""
    inputs = InputTables(spark, input_dir)
    country_years = (
        inputs.read("country_bronze")
        .where(F.col("year") <= latest_year)
        .select(*COUNTRY_YEAR)
        .distinct()
    )
    gap_start = F.col("first_year")
    gap_end = F.col("last_year")
    gaps = country_years.select(
        COUNTRY_CODE,
        (F.col("year") + 1).alias("first_year"),
        (
            F.lead("year", 1, latest_year + 1).over(year_ordered_window([COUNTRY_CODE]))
            - 1
        ).alias("last_year"),
    ).where(gap_start <= gap_end)
    gap_stats = gaps.withColumns(
        {"year_count": gap_end - gap_start + 1, "is_trailing": gap_end == latest_year}
    )
    return join_countries(gap_stats, inputs.read("areas"))


def bronze_reconciliation(
    spark: SparkSession, input_dir: str, tolerance_percent: float = 1.0
) -> DataFrame:
    """Reconcile bronze with the latest releases; return values outside the tolerance or missing on one side."""
    inputs = InputTables(spark, input_dir)
    columns = list(INDICATOR_COLUMNS.values())
    bronze = inputs.read("country_bronze").dropna(subset=COUNTRY_YEAR)
    releases = select_history_releases(inputs.read("indicator_observations"))
    # Aggregating the union deduplicates both sides and matches them by key in a single shuffle.
    country_years = aggregate_by_key(
        bronze.unionByName(releases, allowMissingColumns=True),
        COUNTRY_YEAR,
        latest_struct(["row_id"], columns, F.isnotnull("row_id")).alias("bronze"),
        F.struct(*latest_value_per_metric(RELEASE_ORDER, INDICATOR_COLUMNS)).alias(
            "source"
        ),
    )
    stack_args = [
        arg
        for metric, column in INDICATOR_COLUMNS.items()
        for arg in (F.lit(metric), f"bronze.{column}", f"source.{column}")
    ]
    pairs = country_years.select(
        *COUNTRY_YEAR,
        F.stack(F.lit(len(columns)), *stack_args).alias(
            "metric", "bronze_value", "source_value"
        ),
    )

    bronze_value = F.col("bronze_value")
    source_value = F.col("source_value")
    finding = (
        F.when(bronze_value.isNotNull() & source_value.isNull(), "bronze_only")
        .when(bronze_value.isNull() & source_value.isNotNull(), "source_only")
        .when(
            F.abs(bronze_value - source_value) * 100
            > F.abs(source_value) * tolerance_percent,
            "differs",
        )
    )
    return join_countries(
        pairs.withColumn("finding", finding).where(F.isnotnull("finding")),
        inputs.read("areas"),
    )


def unknown_area_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the codes in each source table that match no country, with row counts and suggested corrections."""
    inputs = InputTables(spark, input_dir)
    areas = inputs.read("areas")
    columns_by_table = {
        "indicator_observations": (F.col("area_code"), "obs_id"),
        "wage_observations": (strip_suffix("ref_area"), "obs_id"),
        "country_bronze": (F.col(COUNTRY_CODE), "row_id"),
    }
    code_occurrences = union_all(
        inputs.read(table).select(
            F.lit(table).alias("source_table"),
            code.alias(COUNTRY_CODE),
            F.col(id_column).alias("row"),
        )
        for table, (code, id_column) in columns_by_table.items()
    )
    # Counting before the join spreads skewed codes by row id. Spark pushes the join down if it can broadcast.
    unknown_codes = (
        code_occurrences.where(F.isnotnull(COUNTRY_CODE))
        .groupBy("source_table", COUNTRY_CODE)
        .agg(F.count_distinct("row").alias("row_count"))
        .join(select_countries(areas), COUNTRY_CODE, "left_anti")
        .withColumnRenamed(COUNTRY_CODE, "code")
    )

    code = F.col("code")
    suggested_code = F.col("suggested_code")
    reason = (
        F.when(F.trim(code) == "", "blank")
        .when(F.isnotnull("area_code"), "untracked")
        .when(suggested_code.isNotNull(), "misspelt")
        .otherwise("unlisted")
    )
    area_codes = areas.select("area_code")
    return (
        unknown_codes.join(area_codes, code == F.col("area_code"), "left")
        .join(
            area_codes.toDF("tidied_code"),
            F.upper(F.trim(code)) == F.col("tidied_code"),
            "left",
        )
        .withColumn("suggested_code", F.nullif("tidied_code", code))
        .select(
            "source_table", code, "row_count", suggested_code, reason.alias("reason")
        )
    )
