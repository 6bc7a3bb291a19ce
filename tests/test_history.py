"""Tests for jobs that incrementally update a stored table across runs."""

import pytest

from numeraire.domain import COUNTRY_CODE
from numeraire.plans.history import (
    country_selective_rewrite,
    history_backfill,
    history_upsert,
)
from numeraire.sinks.warehouse import SILVER, Warehouse
from tests.rows import make_area, make_bronze_row, make_indicator_release
from tests.support import (
    add_input_file,
    collect_sorted_rows,
    list_parquet_files,
    write_inputs,
)

AREAS_WITH_COLLIDING_NAMES = [
    make_area("AAA", "Twin/Land"),
    make_area("BBB", "TWIN/LAND"),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_upsert_accumulates_years_and_preserves_withdrawn_values(
    spark, tmp_path, output
):
    inputs = write_inputs(
        tmp_path,
        areas=AREAS_WITH_COLLIDING_NAMES,
        country_bronze=[make_bronze_row("AAA", 2022, average_wage=7.0)],
    )

    def upsert_releases(*releases):
        add_input_file(
            inputs,
            "indicator_observations",
            [
                make_indicator_release("gdp_ppp", "AAA", *release)
                for release in releases
            ],
        )
        return collect_sorted_rows(
            history_upsert(spark, inputs, output),
            "year",
            "average_wage",
            "gdp_ppp_dollars",
            "action",
        )

    assert upsert_releases((2022, 1.0), (2023, 2.0)) == [
        (2022, 7, 1, "updated"),
        (2023, None, 2, "inserted"),
    ]
    assert upsert_releases() == [
        (2022, 7, 1, "unchanged"),
        (2023, None, 2, "unchanged"),
    ]
    assert upsert_releases((2022, 5.0), (2023, None), (2024, None)) == [
        (2022, 7, 5, "updated"),
        (2023, None, 2, "unchanged"),
    ]


def test_upsert_includes_late_arriving_and_corrected_bronze_rows(
    spark, tmp_path, output
):
    releases = [
        make_indicator_release("gdp_ppp", "AAA", year, 5.0) for year in (2021, 2023)
    ]
    bronze_rows = [make_bronze_row("AAA", 2021, average_wage=7.0)]
    inputs = write_inputs(
        tmp_path,
        areas=AREAS_WITH_COLLIDING_NAMES,
        country_bronze=bronze_rows,
        indicator_observations=releases,
    )
    history_upsert(spark, inputs, output)

    late_rows = [
        make_bronze_row("AAA", year, average_wage=8.0, gdp_ppp_dollars=1.0)
        for year in (2021, 2022, 2023)
    ]
    add_input_file(inputs, "country_bronze", late_rows)
    for action in ("updated", "unchanged"):
        history_rows = collect_sorted_rows(
            history_upsert(spark, inputs, output),
            "year",
            "average_wage",
            "gdp_ppp_dollars",
            "action",
        )
        assert history_rows == [
            (2021, 8, 5, action),
            (2022, 8, 1, "unchanged"),
            (2023, 8, 5, action),
        ]


def test_rewrites_only_countries_with_new_years(spark, tmp_path, output):
    bronze_rows = [
        make_bronze_row(code, 2023, gdp_ppp_dollars=1.0) for code in ("AAA", "BBB")
    ]
    inputs = write_inputs(
        tmp_path, areas=AREAS_WITH_COLLIDING_NAMES, country_bronze=bronze_rows
    )
    country_selective_rewrite(spark, inputs, output)
    initial_files = list_parquet_files(tmp_path / "out")

    corrections = [
        make_bronze_row(code, 2023, gdp_ppp_dollars=2.0) for code in ("AAA", "BBB")
    ]
    add_input_file(
        inputs,
        "country_bronze",
        [*corrections, make_bronze_row("AAA", 2024, gdp_ppp_dollars=3.0)],
    )
    for _ in range(2):
        stored_df = country_selective_rewrite(spark, inputs, output)
        assert collect_sorted_rows(
            stored_df, COUNTRY_CODE, "year", "gdp_ppp_dollars", "load_no"
        ) == [
            ("AAA", 2023, 2, 2),
            ("AAA", 2024, 3, 2),
            ("BBB", 2023, 1, 1),
        ]
    assert initial_files < list_parquet_files(tmp_path / "out")
    country_df = (
        Warehouse(spark, output)
        .open(SILVER, "country_store")
        .lookup(COUNTRY_CODE, "AAA")
    )
    assert collect_sorted_rows(country_df, "year", "country_name") == [
        (2023, "twin/land"),
        (2024, "twin/land"),
    ]


def test_backfill_overwrites_only_requested_years(spark, tmp_path, output):
    def make_releases(value):
        return [
            make_indicator_release("gdp_ppp", "AAA", year, value)
            for year in (2010, 2011)
        ]

    inputs = write_inputs(
        tmp_path,
        areas=AREAS_WITH_COLLIDING_NAMES[:1],
        indicator_observations=make_releases(1.0),
    )
    history_backfill(spark, inputs, output, 2010, 2011)
    add_input_file(inputs, "indicator_observations", make_releases(2.0))
    history_df = history_backfill(spark, inputs, output, 2011, 2012)
    assert collect_sorted_rows(history_df, "year", "gdp_ppp_dollars") == [
        (2010, 1),
        (2011, 2),
        (2012, None),
    ]
