"""The silver task: build validated tables for the latest year from the landed API responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    AS_PUBLISHED,
    COUNTRY_CODE,
    DEFAULT_RUN_YEAR,
    EXCHANGE_RATE,
    INDICATORS,
    METRICS,
    PUBLISHING_LAG,
    WAGES,
    Conventions,
)
from numeraire.frames import union_all
from numeraire.locations import Location, materialize, get_shared_scratch_dir
from numeraire.operators.countries import extend_history
from numeraire.operators.expectations import (
    ALL_DATA_EXIST,
    INDICATOR_RULES,
    WAGE_RULE,
    ExpectationValidator,
    ExpectationResult,
)
from numeraire.operators.fx import get_last_reported_rates, get_preferred_rates
from numeraire.operators.snapshots import (
    build_metric_panel,
    compute_indicator_yoy,
    join_previous_year_wages,
    join_wages_with_rates,
)
from numeraire.plans.run import SILVER_INPUTS, Run, exclusive_run
from numeraire.sinks.snapshot import BucketSpec
from numeraire.sinks.table import Table
from numeraire.sinks.warehouse import BRONZE, SILVER, Warehouse, write_all
from numeraire.sources.indicators import ENTRY_ORDER, parse_entries_with_area_code
from numeraire.sources.tables import InputTables
from numeraire.sources.wages import parse_wage_lines

# There is a silver and a gold table for each subject: the five metrics, and the country histories.
COUNTRY = "country"
SUBJECTS = (*METRICS, COUNTRY)
SILVER_SUFFIX = "_silver"
_SOURCE_TABLES_BY_SUBJECT = {
    **dict.fromkeys(INDICATORS, ("indicator_responses",)),
    **dict.fromkeys(WAGES, ("indicator_responses", "wage_responses", "areas")),
    COUNTRY: SILVER_INPUTS,
}

EXPECTATION_LOG = "expectation_log"
_LOG_SCHEMA = "table_name string, rule_name string, action string, passed bigint, failed bigint, rows_written bigint"

log = logging.getLogger(__name__)


def silver_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Rebuild all silver tables and return how many rows passed and failed each expectation."""
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        write_silver(run, SUBJECTS)
        return write_expectation_log(run)


def indicator_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Rebuild the three indicator tables with each area's latest value, previous value and year-over-year change.

    Areas missing either value are dropped; world and regional aggregates are kept.
    """
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        return _build_and_read(run, INDICATORS)


def wage_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Rebuild the two wage tables with annual wages and exchange rates for the latest and previous year.

    Rows with a missing wage or rate, and rows for excluded areas, are dropped.
    """
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        return _build_and_read(run, WAGES)


def country_silver(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Rebuild each country's history from its bronze rows plus its row for the latest year.

    Years with a missing metric are kept, with ``all_data_exist`` set to false.
    """
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        return _build_and_read(run, [COUNTRY])


def country_panel(
    spark: SparkSession,
    input_dir: str,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
) -> DataFrame:
    """Return all five metrics for the latest year in dollars, one row per area that reports a minimum wage."""
    inputs = InputTables(spark, input_dir)
    latest_year = run_year - PUBLISHING_LAG
    wages = landed_wages(inputs, [latest_year], conventions)
    indicators = landed_indicators(inputs, [latest_year])
    return build_metric_panel(
        wages, indicators, latest_year, not conventions.panel_without_minimum_wage
    )


def get_silver_table_name(subject: str) -> str:
    return subject + SILVER_SUFFIX


def get_silver_table(warehouse: Warehouse, subject: str) -> Table:
    return warehouse.table(SILVER, get_silver_table_name(subject))


def get_history_bucket_spec(inputs: InputTables) -> BucketSpec:
    """Return the bucket spec for a country history table, using the bronze table as a size estimate."""
    return BucketSpec.for_size(
        inputs.spark, COUNTRY_CODE, inputs.size("country_bronze")
    )


def landed_indicators(inputs: InputTables, years: Sequence[int]) -> DataFrame:
    """Parse the indicator responses for ``years`` and compute the latest year's year-over-year change."""
    responses = _filter_responses(inputs.read("indicator_responses"), INDICATORS, years)
    return compute_indicator_yoy(parse_entries_with_area_code(responses), max(years))


def landed_wages(
    inputs: InputTables, years: Sequence[int], conventions: Conventions
) -> DataFrame:
    """Parse the annual wages for ``years`` and join them to their exchange rates."""
    rate_entries = parse_entries_with_area_code(
        _filter_responses(inputs.read("indicator_responses"), [EXCHANGE_RATE], years)
    )
    areas = inputs.read("areas")
    if conventions.dependable_rates:
        rates = get_preferred_rates(rate_entries, areas, ENTRY_ORDER)
    else:
        rates = get_last_reported_rates(rate_entries, areas)
    return join_wages_with_rates(
        parse_wage_lines(
            _filter_responses(inputs.read("wage_responses"), WAGES, years)
        ),
        rates,
    )


def write_expectation_log(run: Run) -> DataFrame:
    """Write and return a report of the expectation results stored in each silver table's properties."""
    entries = [
        (get_silver_table_name(subject), *ExpectationResult(**result))
        for subject in SUBJECTS
        for result in get_silver_table(run.warehouse, subject).properties()[
            "expectations"
        ]
    ]
    return run.warehouse.report(EXPECTATION_LOG, entries, _LOG_SCHEMA, **run.stamp)


def write_silver(run: Run, subjects: Sequence[str]) -> None:
    """Overwrite the silver tables for ``subjects``. Each response body is parsed once and reused across tables."""
    # Validate the input schemas first, so a missing column fails the task before any table is written.
    for table in {
        table for subject in subjects for table in _SOURCE_TABLES_BY_SUBJECT[subject]
    }:
        run.inputs.read(table)
    with get_shared_scratch_dir(run.spark).temporary_child("staging") as staging_dir:
        parse = partial(_parse_required_responses, run, subjects, staging_dir)
        parsed = write_all(
            run.spark,
            {"wages": partial(parse, WAGES), "indicators": partial(parse, INDICATORS)},
        )
        write_tasks = {
            get_silver_table_name(subject): partial(
                _write_silver_table, run, subject, **parsed
            )
            for subject in subjects
        }
        write_all(run.spark, write_tasks)


def _parse_required_responses(
    run: Run, subjects: Sequence[str], folder: Location, metrics: Sequence[str]
) -> DataFrame | None:
    """Parse the wage or indicator responses required by ``subjects``, or return None if none are needed."""
    read = (
        partial(landed_wages, conventions=run.conventions)
        if metrics == WAGES
        else landed_indicators
    )
    if set(metrics) & set(subjects):
        return materialize(
            read(run.inputs, [run.latest_year - 1, run.latest_year]), folder
        )
    # The country histories read only the latest year, and only once, so there is no need to materialize it.
    return read(run.inputs, [run.latest_year]) if COUNTRY in subjects else None


def _write_silver_table(
    run: Run, subject: str, wages: DataFrame, indicators: DataFrame
) -> None:
    table = get_silver_table(run.warehouse, subject)
    subject_filter = F.col("metric") == subject
    if subject in INDICATORS:
        validator = ExpectationValidator(
            indicators.where(subject_filter), INDICATOR_RULES
        )
        table.overwrite(validator.rows)
    elif subject in WAGES:
        yoy_wages = join_previous_year_wages(
            wages.where(subject_filter),
            run.latest_year,
            run.conventions.pair_wages_by_series,
        )
        validator = ExpectationValidator(yoy_wages, [WAGE_RULE])
        table.overwrite(validator.rows)
    else:
        bucket_spec = get_history_bucket_spec(run.inputs)
        # Count after the last shuffle so that rows from a recomputed map task are not double-counted.
        validator = ExpectationValidator(
            bucket_spec.arrange(_build_country_histories(run, wages, indicators)),
            [ALL_DATA_EXIST],
        )
        table.overwrite_buckets(validator.rows, bucket_spec, arranged=True)

    results = validator.outcomes()
    table.current.set_properties(
        **run.stamp, expectations=[result._asdict() for result in results]
    )
    for result in results:
        log.info(
            "%s: %s (%s): %d passed, %d failed, %d rows written",
            get_silver_table_name(subject),
            *result,
        )


def _build_country_histories(
    run: Run, wages: DataFrame, indicators: DataFrame
) -> DataFrame:
    new_rows = build_metric_panel(
        wages,
        indicators,
        run.latest_year,
        not run.conventions.panel_without_minimum_wage,
    )
    if run.conventions.keep_earlier_runs:
        run_panels = (
            run.warehouse.table(BRONZE, "run_panels")
            .overwrite_partitions(new_rows, "year")
            .read()
        )
        new_rows = run_panels.where(F.col("year") <= run.latest_year)
    histories = extend_history(
        run.inputs.read("country_bronze"), new_rows, run.inputs.read("areas")
    )
    return histories.withColumn(ALL_DATA_EXIST.name, ALL_DATA_EXIST.holds)


def _filter_responses(
    responses: DataFrame, metrics: Sequence[str], years: Sequence[int]
) -> DataFrame:
    return responses.where(F.col("metric").isin(*metrics) & F.col("year").isin(*years))


def _build_and_read(run: Run, subjects: Sequence[str]) -> DataFrame:
    write_silver(run, subjects)
    return union_all(
        get_silver_table(run.warehouse, subject).read() for subject in subjects
    )
