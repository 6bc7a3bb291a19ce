"""Tests for reading input tables and parsing response bodies. All bodies, including malformed ones, are synthetic."""

import csv
import io
import json
import random
from contextlib import suppress
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from numeraire.domain import COUNTRY_CODE
from numeraire.errors import MissingColumnsError
from numeraire.plans.history import country_dim
from numeraire.plans.ingest import (
    indicator_json_ingest,
    price_quote_ingest,
    wage_csv_ingest,
)
from numeraire.plans.quality import history_gaps
from numeraire.plans.silver import country_silver
from numeraire.sinks.warehouse import REPORTS, Warehouse
from numeraire.sources.areas import build_standard_areas
from numeraire.sources.tables import InputTables
from numeraire.sources.wages import HEADER_NAMES
from numeraire.streaming.indicators import stream_indicator_ingest
from tests.rows import (
    WAGE_HEADER,
    make_indicator_body,
    make_quote,
    make_response,
    make_wage_body,
)
from tests.support import assert_frames_equal, collect_sorted_rows, write_inputs


def test_indicator_ingest_preserves_entry_positions_and_nulls_non_numeric_values(
    spark, tmp_path
):
    body = r"""[{}, [
        {"countryiso3code": "AAA", "country": {"value": " Curaçao "}, "value": 25e2},
        7,
        {"countryiso3code": "", "country": null, "value": "12"},
        {"countryiso3code": "bbb", "value": 123456789012345678901234567890123456789012},
        {}
    ]]"""
    inputs = write_inputs(
        tmp_path, indicator_responses=[make_response("gdp_ppp", 2024, body)]
    )
    assert collect_sorted_rows(
        indicator_json_ingest(spark, inputs),
        "entry_no",
        COUNTRY_CODE,
        "country_region",
        "obs_value",
    ) == [
        (1, "AAA", " Curaçao ", 2500.0),
        (3, None, None, None),
        (4, "bbb", None, 1.2345678901234568e41),
        (5, None, None, None),
    ]


def test_malformed_indicator_bodies_return_empty_result_with_all_columns(
    spark, tmp_path
):
    valid_body = make_indicator_body(AAA=1.0)
    bodies = [
        None,
        "",
        '{"error": "Invalid request"}',
        '[{"message": []}, []]',
        "<html>",
        valid_body[:-1],
        valid_body + "]",
    ]
    inputs = write_inputs(
        tmp_path,
        indicator_responses=[make_response("gdp_ppp", 2024, body) for body in bodies],
    )
    entries_df = indicator_json_ingest(spark, inputs)
    assert entries_df.count() == 0
    assert entries_df.columns == [
        "response_id",
        "entry_no",
        "metric",
        "year",
        COUNTRY_CODE,
        "country_region",
        "obs_value",
    ]


def test_indicator_ingest_matches_strict_json_parser_on_fuzzed_bodies(spark, tmp_path):
    rng = random.Random(9)
    valid_body = make_indicator_body(AAA=-1.5e-7, Ünï=None, CCC=120)
    responses, expected = [], []
    for _ in range(4000):
        offset = rng.randrange(len(valid_body) + 1)
        body = (
            valid_body[:offset]
            + rng.choice(["", *"[]{},:\"'\\/ \t\n0.+-eN"])
            + valid_body[offset + rng.randrange(3) :]
        )
        responses.append(make_response("gdp_ppp", 2024, body))
        with suppress(json.JSONDecodeError):
            expected += [
                (
                    responses[-1]["response_id"],
                    entry_no,
                    entry.get("countryiso3code") or None,
                    entry.get("value"),
                )
                for entry_no, entry in enumerate(
                    json.loads(body, parse_int=float)[1], 1
                )
            ]
    entries_df = indicator_json_ingest(
        spark, write_inputs(tmp_path, indicator_responses=responses)
    )
    assert (
        collect_sorted_rows(
            entries_df, "response_id", "entry_no", COUNTRY_CODE, "obs_value"
        )
        == expected
    )


def test_wage_ingest_handles_lines_truncated_at_any_offset(spark, tmp_path):
    header = f"NOTE,{WAGE_HEADER},SOURCE\r\n"
    line = '"a, ""b"", c",AAA,USD,F,12.5,A,A,V,"d, ""e"""\r\n'
    responses = [
        make_response("minimum_wage", 2024, header + line[:length])
        for length in range(1, len(line) + 1)
    ]
    expected = [
        (response["response_id"], fields[7] or None)
        for response in responses
        for fields in csv.reader([response["body"].removeprefix(header)])
        if len(fields) == 9
    ]
    wages_df = wage_csv_ingest(spark, write_inputs(tmp_path, wage_responses=responses))
    assert collect_sorted_rows(wages_df, "response_id", "price_base") == expected


def test_wage_fields_round_trip_through_csv_writer(spark, tmp_path):
    rng = random.Random(7)
    responses = []
    expected = []
    for _ in range(40):
        header, buffer = rng.sample([*HEADER_NAMES, "NOTE"], 8), io.StringIO()
        writer = csv.DictWriter(
            buffer, header, lineterminator=rng.choice(["\n", "\r\n"])
        )
        rows = [
            {
                name: "".join(rng.choices('ab ,"\\é;', k=rng.randrange(5)))
                for name in header
            }
            | {"OBS_VALUE": rng.uniform(-1e9, 1e9)}
            for _ in range(20)
        ]
        writer.writeheader()
        writer.writerows(rows)
        responses.append(make_response("minimum_wage", 2024, buffer.getvalue()))
        expected += [
            (
                responses[-1]["response_id"],
                line_no,
                *(row[name] or None for name in HEADER_NAMES),
            )
            for line_no, row in enumerate(rows, 1)
        ]
    wages_df = wage_csv_ingest(spark, write_inputs(tmp_path, wage_responses=responses))
    assert (
        collect_sorted_rows(
            wages_df, "response_id", "line_no", *map(str.lower, HEADER_NAMES)
        )
        == expected
    )


def test_wage_ingest_parses_one_megabyte_quoted_field(spark, tmp_path):
    note = '"' + 'so ""far"", ' * 90_000 + '"'
    body = f"NOTE,{WAGE_HEADER}\n{note},AAA,USD,F,5,A,A,V"
    wages_df = wage_csv_ingest(
        spark,
        write_inputs(
            tmp_path, wage_responses=[make_response("minimum_wage", 2024, body)]
        ),
    )
    assert collect_sorted_rows(wages_df, "ref_area", "obs_value") == [("AAA", 5.0)]


def test_missing_wages_are_null_and_rejects_are_reported(spark, tmp_path):
    body = make_wage_body(
        "AAA,USD,F,NaN", "AAA,USD,F,..", "AAA,USD", "AAA,USD,F,", "AAA,USD,F,0"
    )
    responses = [
        make_response("minimum_wage", 2024, text)
        for text in (body, "REF_AREA,SEX\nAAA,F", None)
    ]
    output = str(tmp_path / "out")
    wages_df = wage_csv_ingest(
        spark, write_inputs(tmp_path, wage_responses=responses), output
    )
    assert collect_sorted_rows(wages_df, "line_no", "obs_value") == [
        (1, None),
        (2, None),
        (4, None),
        (5, 0.0),
    ]
    report = Warehouse(spark, output).table(REPORTS, "wage_ingest").read().first()
    assert report.asDict() == {
        "unreadable_bodies": 2,
        "accepted_lines": 4,
        "rejected_lines": 1,
    }


def test_quotes_are_classified_and_deduplicated(spark, tmp_path):
    day = datetime(2026, 1, 5)
    valid_quote, zero_quote, string_quote = (
        make_quote(day, prev_close_price=close) for close in (2000, 0, "2000")
    )
    inputs = write_inputs(
        tmp_path,
        price_quotes=[
            valid_quote,
            valid_quote,
            zero_quote,
            string_quote,
            make_quote(day) | {"body": '{"price": 1'},
        ],
    )
    assert collect_sorted_rows(
        price_quote_ingest(spark, inputs), "status", "usd_per_kg"
    ) == [
        ("malformed", None),
        ("no_price", None),
        ("no_price", None),
        ("ok", 62207.0),
    ]


def test_reads_responses_stored_as_individual_files(spark, tmp_path):
    def write_response(path, body):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(body)

    write_response(
        "indicator_responses/metric=gdp_ppp/year=2024/9.json",
        make_indicator_body(AAA=1.0, BBB=2.0),
    )
    write_response(
        "indicator_responses/metric=gdp_ppp/year=2024/10.json",
        make_indicator_body(AAA=3.0).replace(", ", ",\n"),
    )
    write_response(
        "wage_responses/metric=minimum_wage/year=2023/1.csv",
        make_wage_body("AAA,USD,F,5"),
    )
    write_response("price_quotes/4.json", '{"prev_close_price": 2000}')

    inputs = str(tmp_path)
    latest_df = stream_indicator_ingest(spark, inputs)
    assert collect_sorted_rows(latest_df, COUNTRY_CODE, "year", "obs_value") == [
        ("AAA", 2024, 3.0),
        ("BBB", 2024, 2.0),
    ]
    assert collect_sorted_rows(
        wage_csv_ingest(spark, inputs), "metric", "year", "obs_value"
    ) == [("minimum_wage", 2023, 5.0)]
    assert collect_sorted_rows(
        price_quote_ingest(spark, inputs), "quote_id", "usd_per_oz"
    ) == [(4, 2000.0)]


def test_inputs_can_be_catalog_tables(spark, awkward_dir):
    spark.sql("CREATE DATABASE landed")
    for table in ("areas", "country_bronze"):
        InputTables(spark, awkward_dir).read(table).write.saveAsTable(f"landed.{table}")
    assert_frames_equal(
        history_gaps(spark, "catalog:landed"), history_gaps(spark, awkward_dir)
    )
    assert InputTables(spark, "catalog:landed").size("areas") > 0


def test_missing_bronze_column_raises(spark, tmp_path):
    inputs = write_inputs(tmp_path)
    (file,) = (tmp_path / "country_bronze.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("average_wage"), file)
    with pytest.raises(MissingColumnsError, match="average_wage"):
        country_silver(spark, inputs)


def test_standard_areas_have_unique_table_name_per_tracked_country(spark, tmp_path):
    build_standard_areas(spark).write.parquet(str(tmp_path / "areas.parquet"))
    areas_by_code = {
        row.area_code: row for row in country_dim(spark, str(tmp_path)).collect()
    }
    assert len({row.gold_table for row in areas_by_code.values() if row.tracked}) == 45
    assert {code for code, row in areas_by_code.items() if not row.tracked} == {
        "CRI",
        "LVA",
        "THA",
    }
    assert (
        areas_by_code["EMU"].gold_table,
        areas_by_code["EMU"].currency_area_count,
    ) == ("euro_area_data", 18)
