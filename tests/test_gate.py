"""Tests for the publication gate, which blocks a summary whose country code count drops too far."""

from datetime import datetime

from numeraire.plans.gate import (
    LOST_CODES,
    OFFERED,
    REPLAY_FOLDER,
    gated_publish,
    publication_gate,
)
from numeraire.sinks.warehouse import REPORTS, Warehouse
from tests.rows import make_indicator_response, make_price
from tests.support import collect_sorted_rows, list_parquet_files, write_inputs


def make_fetched_response(
    metric: str, year: int, fetch_year: int, codes: range, value: float
) -> dict:
    response = make_indicator_response(
        metric, year, **{f"A{number}": value for number in codes}
    )
    return response | {"fetched_at": datetime(fetch_year, 1, 1)}


def test_allows_two_percent_coverage_drop_and_leaves_blocked_table_unchanged(
    spark, tmp_path
):
    metrics = ("gdp_ppp", "gdp_ppp_per_capita", "current_account_balance")
    responses = [
        make_fetched_response(metric, year, 2025, range(50), -2.0)
        for metric in metrics
        for year in (2022, 2023)
    ]
    for metric, codes in zip(metrics, (range(49), range(48), range(10, 60))):
        responses += [
            make_fetched_response(metric, year, 2026, codes, 6.0)
            for year in (2022, 2023, 2024)
        ]
    prices = [make_price(year, 1.0, 2.0) for year in (2022, 2023, 2024)]
    inputs = write_inputs(tmp_path, indicator_responses=responses, gold_prices=prices)

    assert collect_sorted_rows(
        publication_gate(spark, inputs, str(tmp_path / "out"))
    ) == [
        ("average_wage", 0, 0, 0, "replaced", 0, 0),
        ("current_account_balance", 50, 50, 10, "replaced", 50, 150),
        ("gdp_ppp", 50, 49, 1, "replaced", 49, 147),
        ("gdp_ppp_per_capita", 50, 48, 2, "held", 50, 50),
        ("minimum_wage", 0, 0, 0, "replaced", 0, 0),
    ]
    replay_dir = tmp_path / "out" / REPLAY_FOLDER
    assert list_parquet_files(tmp_path / "out") == list_parquet_files(replay_dir)
    warehouse = Warehouse(spark, str(replay_dir))
    assert warehouse.table(OFFERED, "gdp_ppp_per_capita").read().count() == 48
    assert collect_sorted_rows(
        warehouse.table(REPORTS, LOST_CODES).read().where("metric = 'gdp_ppp'")
    ) == [("gdp_ppp", "A49")]

    published_files = list_parquet_files(replay_dir / "gold")
    decisions = collect_sorted_rows(
        gated_publish(spark, inputs, str(replay_dir)), "decision"
    )
    assert decisions == [("held",)] + [("replaced",)] * 4
    assert list_parquet_files(replay_dir / "gold") == published_files
