"""Streaming results are independent of batching, arrival order, restarts and failures."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from numeraire.jobs import JOBS
from numeraire.sinks import keyed
from numeraire.sinks.warehouse import SILVER, Warehouse
from numeraire.streaming.feed import Pace
from numeraire.streaming.indicators import stream_indicator_yoy
from numeraire.streaming.prices import stream_price_daily_bars, stream_price_upsert
from tests.awkward import generate_edge_case_tables
from tests.rows import make_area, make_indicator_release, make_quote, make_wage_release
from tests.support import (
    add_input_file,
    assert_frames_equal,
    failing_write,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    run_sql_equivalent,
    wait_until,
    write_inputs,
)

# Maps each stream to its source table and the last table it writes in each micro-batch.
STREAMS = {
    "stream_indicator_ingest": ("indicator_responses", "indicator_current"),
    "stream_indicator_yoy": ("indicator_observations", "indicator_pairs"),
    "stream_wage_usd": ("wage_observations", "wage_releases_usd"),
    "stream_expectation_counts": ("wage_observations", "wage_release_quality"),
    "stream_price_upsert": ("price_quotes", "quoted_prices"),
    "stream_price_daily_bars": ("price_quotes", "daily_bars"),
    "stream_country_gold": ("country_bronze", "country_current"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_input_and_failures(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(keyed, "MAX_LOADS", 3)
    (source, target), tables = STREAMS[name], generate_edge_case_tables(seed=2)
    rows = random.Random(5).sample(tables[source], len(tables[source]))
    inputs = write_inputs(tmp_path, **tables | {source: rows[0::4]})

    def run_stream():
        return JOBS[name](spark, inputs, str(tmp_path / "out"), Pace(files_per_batch=1))

    run_stream()
    add_input_file(inputs, source, rows[1::4])
    for fail_after_write in (False, True):
        with failing_write(target, fail_after_write), pytest.raises(
            StreamingQueryException
        ):
            run_stream()
    add_input_file(inputs, source, rows[2::4])
    add_input_file(inputs, source, rows[3::4])
    assert_frames_equal(run_stream(), run_sql_equivalent(name, inputs))


@pytest.mark.parametrize(
    "name",
    [
        "stream_indicator_yoy",
        "stream_wage_usd",
        "stream_expectation_counts",
        "stream_price_daily_bars",
    ],
)
def test_small_batch_scans_small_fraction_of_large_state(spark, tmp_path, name):
    source = STREAMS[name][0]
    output = tmp_path / "out"
    state_row_count = 60_000
    make_row = {
        "indicator_observations": lambda n: make_indicator_release(
            "gdp_ppp", f"A{n // 3}", 2020 + n % 3, n + 1.0
        ),
        "wage_observations": lambda n: make_wage_release(
            "minimum_wage", f"A{n}", 2020, n + 1.0
        ),
        "price_quotes": lambda n: make_quote(
            datetime(2020, 1, 1 + n % 28), price=n + 1
        ),
    }[source]
    rows = list(map(make_row, range(state_row_count)))
    tables = {
        "indicator_observations": [
            make_indicator_release("exchange_rate", "USA", 2020, 1.0)
        ]
    }
    tables[source] = random.Random(0).sample(rows, state_row_count)
    inputs = write_inputs(tmp_path, areas=[make_area("USA", "Dollar Land")], **tables)
    JOBS[name](spark, inputs, str(output))
    rows_scanned_in_first_run = count_scanned_rows(spark, output)

    redelivered_and_new_rows = (
        rows[::6000] + rows[-1:] + list(map(make_row, range(1, state_row_count, 6000)))
    )
    add_input_file(inputs, source, redelivered_and_new_rows)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        result_df = JOBS[name](spark, inputs, str(output))
    assert (
        0
        < count_scanned_rows(spark, output) - rows_scanned_in_first_run
        < 0.06 * state_row_count
    )
    assert_frames_equal(result_df, run_sql_equivalent(name, inputs))


def test_withdrawal_deletes_both_yoy_pairs_and_stale_release_does_not_restore_them(
    spark, tmp_path
):
    def make_release(year, value):
        return make_indicator_release("gdp_ppp", "AAA", year, value)

    initial = [
        make_release(2020, 100.0),
        make_release(2021, 110.0),
        make_release(2022, 121.0),
        make_release(2023, 242.0),
    ]
    stale = make_release(2021, 1.0)
    withdrawal = make_release(2021, None)
    revision = make_release(2021, 50.0)
    inputs = write_inputs(tmp_path)

    def ingest_and_collect(*releases):
        add_input_file(inputs, "indicator_observations", list(releases))
        pairs_df = stream_indicator_yoy(spark, inputs, str(tmp_path / "out"))
        return collect_sorted_rows(pairs_df, "year", "latest_value", "previous_value")

    assert ingest_and_collect(*initial) == [
        (2021, 110, 100),
        (2022, 121, 110),
        (2023, 242, 121),
    ]
    assert ingest_and_collect(withdrawal) == [(2023, 242, 121)]
    assert ingest_and_collect(stale) == [(2023, 242, 121)]
    assert ingest_and_collect(revision) == [
        (2021, 50, 100),
        (2022, 121, 50),
        (2023, 242, 121),
    ]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    inputs = write_inputs(tmp_path)
    output = str(tmp_path / "out")
    stream_price_upsert(spark, inputs, output)
    backfill_file = add_input_file(
        inputs,
        "price_quotes",
        [make_quote(datetime(2016, 1, 5), prev_close_price=1100)],
    )
    os.utime(backfill_file, (0, datetime(2016, 1, 5).timestamp()))
    assert collect_sorted_rows(
        stream_price_upsert(spark, inputs, output), "year", "usd_per_oz"
    ) == [(2016, 1100)]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    inputs = write_inputs(tmp_path)
    output = str(tmp_path / "out")
    prices_table = Warehouse(spark, output).keyed_table(
        SILVER, "quoted_prices", ["year"]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_price_upsert, spark, inputs, output, Pace(every="1 second")
        )
        try:
            wait_until(prices_table.exists)
            add_input_file(
                inputs,
                "price_quotes",
                [make_quote(datetime(2026, 1, 5), prev_close_price=2000)],
            )
            wait_until(lambda: not prices_table.read().isEmpty())
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "year", "usd_per_oz") == [(2026, 2000)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "price_quotes.parquet").mkdir()
    bars_df = stream_price_daily_bars(spark, str(tmp_path))
    assert bars_df.isEmpty()
    assert bars_df.columns == [
        "quote_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "quote_count",
    ]
