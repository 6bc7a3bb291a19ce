"""Tests that results are independent of the caller's SparkSession config. The malformed bodies are synthetic."""

from datetime import datetime

from numeraire.domain import COUNTRY_CODE
from numeraire.plans.ingest import (
    indicator_json_ingest,
    price_quote_ingest,
    response_audit,
)
from tests.rows import make_quote, make_response
from tests.support import collect_sorted_rows, settings, write_inputs

DUPLICATE_KEYS_BODY = (
    '[{"page":1,"page":1},[{"countryiso3code":"AAA","value":1,"value":2}]]'
)


def test_accepts_duplicate_json_keys_and_rejects_trailing_data(spark, tmp_path):
    bodies = [
        DUPLICATE_KEYS_BODY,
        DUPLICATE_KEYS_BODY + ',"end of body"',
        DUPLICATE_KEYS_BODY + ',"end of body"]',
    ]
    input_dir = write_inputs(
        tmp_path,
        indicator_responses=[make_response("gdp_ppp", 2024, body) for body in bodies],
        price_quotes=[
            make_quote(datetime(2026, 1, 5))
            | {"body": '{"ask":1,"ask":1,"prev_close_price":7}'}
        ],
    )

    def run_with_strict_json(job, *columns):
        with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
            return collect_sorted_rows(job(spark, input_dir), *columns)

    assert run_with_strict_json(indicator_json_ingest, COUNTRY_CODE, "obs_value") == [
        ("AAA", 2)
    ]
    assert run_with_strict_json(response_audit, "status") == [
        ("not_json",),
        ("not_json",),
        ("ok",),
    ]
    assert run_with_strict_json(price_quote_ingest, "usd_per_oz") == [(7,)]
