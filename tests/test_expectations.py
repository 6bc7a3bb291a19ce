"""Tests for data quality expectations with drop and warn actions."""

import pytest

from numeraire.frames import literal_rows
from numeraire.operators.expectations import (
    ExpectationValidator,
    Expectation,
    ExpectationResult,
    failed_rule_names,
    count_outcomes,
)
from numeraire.plans.quality import indicator_quarantine, wage_quarantine
from numeraire.sinks.warehouse import REPORTS, SILVER, Warehouse
from tests.rows import make_area, make_indicator_release, make_wage_release
from tests.support import collect_sorted_rows, write_inputs

RULES = [
    Expectation("positive", "amount > 0"),
    Expectation("small", "amount < 10", "warn"),
]


@pytest.fixture
def amounts(spark):
    return literal_rows(spark, [(5,), (50,), (-1,), (None,)], "amount int")


def test_null_result_counts_as_failure_and_only_drop_rules_remove_rows(amounts):
    validator = ExpectationValidator(amounts, RULES)
    assert collect_sorted_rows(validator.rows) == [(5,), (50,)]
    assert validator.outcomes() == [
        ExpectationResult("positive", "drop", 2, 2, 2),
        ExpectationResult("small", "warn", 2, 2, 2),
    ]
    assert collect_sorted_rows(count_outcomes(amounts, RULES)) == [
        outcome[:4] for outcome in validator.outcomes()
    ]


def test_failed_rule_names_lists_all_failures_per_row(amounts):
    failed_rules = dict(amounts.select("amount", failed_rule_names(RULES)).collect())
    assert failed_rules == {5: "", 50: "small", -1: "positive", None: "positive,small"}


def test_indicator_quarantine_partitions_by_outcome_and_reports_counts(spark, tmp_path):
    values = {2020: 1.0, 2021: 2.0, 2022: None, 2024: 4.0}
    releases = [
        make_indicator_release("gdp_ppp", "AAA", year, value)
        for year, value in values.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    indicator_quarantine(
        spark,
        write_inputs(tmp_path, indicator_observations=releases),
        warehouse.root.uri,
    )

    valid_df = spark.read.parquet(
        str(
            warehouse.table(SILVER, "checked_indicators").current.location
            / "outcome=kept"
        )
    )
    assert collect_sorted_rows(valid_df, "year") == [(2021,)]
    assert collect_sorted_rows(
        warehouse.open(REPORTS, "checked_indicators").read(),
        "rule_name",
        "passed",
        "failed",
    ) == [
        ("latest_not_null", 3, 1),
        ("previous_not_null", 2, 2),
    ]


def test_quarantines_wages_with_null_value_missing_rate_or_excluded_area(
    spark, tmp_path
):
    wages = [
        ("AAA", 1.0, "USD_PPP"),
        ("BBB", None, "USD"),
        ("CCC", 1.0, "XXX"),
        ("ISR", 1.0, "USD"),
    ]
    inputs = write_inputs(
        tmp_path,
        areas=[make_area("AAA", None)],
        indicator_observations=[
            make_indicator_release("exchange_rate", "AAA", 2020, 1.0)
        ],
        wage_observations=[
            make_wage_release("minimum_wage", code, 2020, value, unit)
            for code, value, unit in wages
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        wage_quarantine(spark, inputs, warehouse.root.uri), "ref_area"
    ) == [("BBB",), ("CCC",), ("ISR",)]
    assert collect_sorted_rows(
        warehouse.open(SILVER, "checked_wages").lookup("outcome", "kept"), "ref_area"
    ) == [("AAA",)]
    assert collect_sorted_rows(
        warehouse.open(REPORTS, "checked_wages").read(), "passed", "failed"
    ) == [(1, 3)]
