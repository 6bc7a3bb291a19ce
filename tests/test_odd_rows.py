"""Edge case tests for reports: null keys, duplicate IDs and empty tables. All rows are synthetic."""

import pytest

from numeraire.domain import COUNTRY_CODE
from numeraire.plans.indicators import indicator_gold_by_year, indicator_yoy
from numeraire.plans.trends import gold_rankings
from tests.rows import make_area, make_bronze_row, make_indicator_release, make_price
from tests.support import assert_rows_equal, collect_sorted_rows, write_inputs

NAN = float("nan")


def test_indicator_yoy_handles_duplicates_nulls_and_nan(spark, tmp_path):
    duplicate_row = make_indicator_release("gdp_ppp", "AAA", 2020, 100.0)
    releases = [
        duplicate_row,
        duplicate_row,
        duplicate_row | {"obs_value": 50.0},
        make_indicator_release("gdp_ppp", "AAA", 2021, 150.0),
        make_indicator_release("gdp_ppp", "AAA", 2021, 999.0) | {"published_at": None},
        make_indicator_release("gdp_ppp", "AAA", 2022, 7.0),
        make_indicator_release("gdp_ppp", "AAA", 2022, NAN),
        make_indicator_release("gdp_ppp", "AAA", 2020, 3.0) | {"year": None},
        make_indicator_release("gdp_ppp", "AAA", 2020, 4.0) | {"metric": None},
        make_indicator_release("gdp_ppp", "AAA", 2021, 5.0) | {"metric": None},
        make_indicator_release("rainfall", "AAA", 2021, 6.0),
        make_indicator_release("gdp_ppp", "aaa", 2021, 8.0),
        make_indicator_release("gdp_ppp", "", 2021, 1.0),
        make_indicator_release("gdp_ppp", None, 2021, 1.0),
    ]
    assert_rows_equal(
        collect_sorted_rows(
            indicator_yoy(
                spark, write_inputs(tmp_path, indicator_observations=releases)
            )
        ),
        [
            ("gdp_ppp", "AAA", 2020, 100.0, None, None),
            ("gdp_ppp", "AAA", 2021, 150.0, 100.0, 50.0),
            ("gdp_ppp", "AAA", 2022, None, 150.0, None),
            ("gdp_ppp", "AAA", None, 3.0, None, None),
            (None, "AAA", 2020, 4.0, None, None),
            (None, "AAA", 2021, 5.0, 4.0, 25.0),
            ("rainfall", "AAA", 2021, 6.0, None, None),
            ("gdp_ppp", "aaa", 2021, 8.0, None, None),
        ],
    )


def test_indicator_gold_by_year_handles_release_and_price_edge_cases(spark, tmp_path):
    duplicate_row = make_indicator_release("gdp_ppp", "AAA", 2018, 8.0)
    inputs = write_inputs(
        tmp_path,
        gold_prices=[
            make_price(2018, 1.0, 2.0),
            make_price(2019, 9.0, 9.0),
            make_price(2019, 2.0, 4.0),
            make_price(2021, None, 8.0),
            make_price(2022, 1.0, 0.0),
            make_price(2023, 1.0, 1.0),
            make_price(2024, 1.0, 8.0),
        ],
        indicator_observations=[
            duplicate_row,
            duplicate_row,
            *(
                make_indicator_release("gdp_ppp", "AAA", year, 24.0)
                for year in range(2019, 2025)
            ),
            make_indicator_release("gdp_ppp", "AAA", 2023, NAN),
            make_indicator_release("gdp_ppp", "AAA", 2019, 1.0) | {"year": None},
            *(
                make_indicator_release(metric, "AAA", 2019, 1.0)
                for metric in ("exchange_rate", None)
            ),
            *(
                make_indicator_release("gdp_ppp", code, 2019, 1.0)
                for code in ("", None)
            ),
        ],
    )
    assert_rows_equal(
        collect_sorted_rows(indicator_gold_by_year(spark, inputs)),
        [
            ("gdp_ppp", "AAA", 2018, 8.0, 4.0, 8.0, 1.0, None),
            ("gdp_ppp", "AAA", 2019, 24.0, 6.0, 12.0, 3.0, 50.0),
            ("gdp_ppp", "AAA", 2021, 24.0, 3.0, None, 3.0, None),
            ("gdp_ppp", "AAA", 2022, 24.0, None, 24.0, 3.0, None),
            ("gdp_ppp", "AAA", 2024, 24.0, 3.0, 24.0, 3.0, None),
        ],
    )


def test_gold_rankings_handles_history_edge_cases(spark, tmp_path):
    duplicate_row = make_bronze_row(
        "AAA", 2020, current_account_balance_dollars=-8.0, minimum_wage=2.0
    )
    inputs = write_inputs(
        tmp_path,
        areas=[
            make_area("AAA", "Aland"),
            make_area("BBB", "Bland"),
            make_area("CCC", "Cland"),
            make_area("WLD", None),
        ],
        gold_prices=[
            make_price(2020, 1.0, 2.0),
            make_price(2021, 1.0, 4.0),
            make_price(2022, 1.0, 0.0),
            make_price(2023, 1.0, 8.0),
        ],
        country_bronze=[
            duplicate_row,
            duplicate_row,
            make_bronze_row(
                "BBB", 2020, current_account_balance_dollars=0.0, minimum_wage=NAN
            ),
            make_bronze_row("CCC", 2020, current_account_balance_dollars=-0.0),
            *(
                make_bronze_row("AAA", year, current_account_balance_dollars=16.0)
                for year in (2021, 2022, 2023, 2024, None)
            ),
            *(
                make_bronze_row(code, 2021, current_account_balance_dollars=99.0)
                for code in ("BBB", "WLD", "aaa", "", None)
            ),
            make_bronze_row("BBB", 2021),
        ],
    )
    assert_rows_equal(
        collect_sorted_rows(gold_rankings(spark, inputs)),
        [
            ("minimum_wage", 2020, "AAA", 1.0, 1, 1, None),
            ("current_account_balance", 2020, "AAA", -4.0, 3, 3, None),
            ("current_account_balance", 2020, "BBB", 0.0, 1, 3, None),
            ("current_account_balance", 2020, "CCC", 0.0, 1, 3, None),
            ("current_account_balance", 2021, "AAA", 4.0, 1, 1, 2),
            ("current_account_balance", 2023, "AAA", 2.0, 1, 1, None),
        ],
    )


def test_float_rounding_in_gold_conversion_does_not_create_ties(spark, tmp_path):
    lower_wage, higher_wage = 1.75, 1.7500000000000002
    assert lower_wage / 3 == higher_wage / 3
    inputs = write_inputs(
        tmp_path,
        areas=[make_area("AAA", "Aland"), make_area("BBB", "Bland")],
        gold_prices=[make_price(2020, 1.0, 3.0)],
        country_bronze=[
            make_bronze_row("AAA", 2020, average_wage=lower_wage),
            make_bronze_row("BBB", 2020, average_wage=higher_wage),
        ],
    )
    assert collect_sorted_rows(
        gold_rankings(spark, inputs), COUNTRY_CODE, "gold_rank"
    ) == [("AAA", 2), ("BBB", 1)]


@pytest.mark.parametrize("job", [indicator_yoy, indicator_gold_by_year, gold_rankings])
def test_empty_inputs_return_no_rows(spark, tmp_path, job):
    assert collect_sorted_rows(job(spark, write_inputs(tmp_path))) == []
