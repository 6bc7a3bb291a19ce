"""Generate small random input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed response bodies. The value pools are
intentionally small to produce duplicate keys, tied timestamps and repeated values.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime

from numeraire.domain import EXCHANGE_RATE, INDICATORS, VALUE_COLUMNS, WAGES
from numeraire.sources.wages import HEADER_NAMES

NAN = float("nan")

AREAS = [
    ("AAA", "Åland  Isles/North", "AAD", False),
    ("BBB", 'Côte "d\'Or", Rep.', "SHR", False),
    ("CCC", "Twin", "SHR", False),
    ("DDDD", "TWIN", "USD", False),
    ("BUN", "Shared Union", "SHR", True),
    ("CUN", None, "SHR", True),
    ("EEE", "No Data", "EED", False),
    ("ISR", "Excluded", "ILS", False),
    ("LVA", None, "SHR", False),
    ("", "Empty Code", "SHR", False),
]
CODES = ["AAA", "BBB", "CCC", "DDDD", "BUN"] * 4 + [
    "CUN",
    "ISR",
    "LVA",
    "WLD",
    "aaa",
    " BBB ",
    "lva",
    " ",
    "",
    None,
]
REF_AREAS = [*CODES, "AAA_R1", "ISR_R1", "CRI", "_R1"]
UNITS = ["SHR"] * 6 + ["SHR_CUR", "AAD", "USD_PPP", "ILS", "XXX", "shr", "_X", None]
SEXES = ["TOTAL"] * 4 + ["F", "M", None]
YEARS = range(2014, 2026)

BROKEN_JSON = [
    None,
    "",
    " ",
    "<html>try later</html>",
    '{"error": "no allowance"}',
    "null",
    "12",
    "[]",
    '[{"total": 4}]',
    '[{"total": 2}, null]',
    '[{"total": "7"}, []]',
    '[{"total": 1}, {"countryiso3code": "AAA", "value": 1}]',
    '[{}, [{"countryiso3code": "AAA", "value": 1}]] and more',
    '[{}, [{"countryiso3code": "AAA", "value": 1}]]]',
    "[{}, [{'countryiso3code': 'AAA', 'value': 1}]]",
    '[{"prev_close_price": 5, "price": 5}]',
    '{"prev_close_price": 5, "price": 5}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    indicators = [*INDICATORS, EXCHANGE_RATE]
    return {
        "areas": [
            dict(zip(("area_code", "display_name", "currency", "is_union"), area))
            for area in AREAS
        ],
        "gold_prices": _random_prices(rng),
        "price_quotes": _shuffle_with_duplicates(
            rng, [_random_quote(rng, quote_id) for quote_id in _ids(rng, 150)]
        ),
        "indicator_responses": [
            _random_response(rng, response_id, indicators, _random_json_body(rng))
            for response_id in _ids(rng, 160)
        ],
        "wage_responses": [
            _random_response(rng, response_id, WAGES, _random_csv_body(rng))
            for response_id in _ids(rng, 60)
        ],
        "country_bronze": [
            _random_bronze_row(rng, row_id) for row_id in _ids(rng, 170)
        ],
        "indicator_observations": _shuffle_with_duplicates(
            rng,
            [
                _random_release(rng, obs_id, indicators)
                | {"area_code": rng.choice(CODES)}
                for obs_id in _ids(rng, 900)
            ],
        ),
        "wage_observations": _shuffle_with_duplicates(
            rng,
            [
                _random_release(rng, obs_id, WAGES) | _random_wage_series(rng)
                for obs_id in _ids(rng, 2500)
            ],
        ),
    }


def _ids(rng: random.Random, count: int) -> list[int]:
    """Return unique IDs in random order, including negative values and values beyond the 32-bit range."""
    return [number * 2**24 for number in rng.sample(range(-count, 2 * count), count)]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
    )


def _random_amount(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            0.0,
            -40.0,
            100.0,
            100.0,
            1000.0,
            *(rng.lognormvariate(4, 2) for _ in range(9)),
        ]
    )


def _random_prices(rng: random.Random) -> list[dict]:
    years = [year for year in YEARS if year != 2016]
    rows = [
        (year, rng.uniform(900, 2500), rng.uniform(3e4, 8e4))
        for year in years + [2023, 2024]
    ]
    rows += [
        (2015, None, 4e4),
        (2018, 1200.0, NAN),
        (2020, 0.0, 0.0),
        (2014, -1.0, -3.0),
    ]
    return [
        dict(zip(("price_id", "year", "usd_per_oz", "usd_per_kg"), (price_id, *row)))
        for price_id, row in enumerate(rows)
    ]


def _random_json_value(rng: random.Random):
    return rng.choice(
        [
            None,
            0,
            -3,
            100,
            1e21,
            "12",
            True,
            [1],
            *(rng.lognormvariate(3, 2) for _ in range(14)),
        ]
    )


def _maybe_corrupt_json(rng: random.Random, payload) -> str | None:
    text = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choices(
        [text, text[: rng.randrange(len(text))], rng.choice(BROKEN_JSON)], [14, 1, 5]
    )[0]


def _drop_random_keys(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.93}


def _random_quote(rng: random.Random, quote_id: int) -> dict:
    body = _drop_random_keys(
        rng,
        {
            "metal": "XAU",
            "prev_close_price": _random_json_value(rng),
            "price": _random_json_value(rng),
        },
    )
    datetime_parts = rng.choice(
        [(1, 1, 0, 0, 0), (3, 29, 2, 30, 0), (3, 29, 9, 0, 0), (12, 31, 23, 59, 59)]
    )
    fetched_at = datetime(rng.choice([2016, 2024, 2025, 2026, 2027]), *datetime_parts)
    return {
        "quote_id": quote_id,
        "fetched_at": fetched_at,
        "body": _maybe_corrupt_json(rng, body),
    }


def _random_response(
    rng: random.Random, response_id: int, metrics, body: str | None
) -> dict:
    return {
        "response_id": response_id,
        "metric": rng.choice([*metrics] * 8 + ["population"]),
        "year": rng.choice([2022, 2023, 2023, 2024, 2024]),
        "fetched_at": datetime(rng.choice([2022, 2024, 2025, 2026]), 9, 1),
        "body": body,
    }


def _random_json_body(rng: random.Random) -> str | None:
    def random_entry():
        country = rng.choice(
            [None, "flat", {"id": "x"}, {"value": ' Ünï, "quoted"\n'}, {"value": ""}]
        )
        fields = {
            "countryiso3code": rng.choice(CODES),
            "country": country,
            "value": _random_json_value(rng),
        }
        return (
            _drop_random_keys(rng, fields)
            if rng.random() < 0.9
            else rng.choice([None, 7, "text", []])
        )

    entries = [random_entry() for _ in range(rng.randrange(7))]
    return _maybe_corrupt_json(
        rng, [{"total": len(entries) + rng.choice([-1, 0, 0, 3])}, entries]
    )


def _random_wage_series(rng: random.Random) -> dict:
    return {
        "ref_area": rng.choice(REF_AREAS),
        "unit_measure": rng.choice(UNITS),
        "sex": rng.choice(SEXES),
        "pay_period": rng.choice(["A"] * 12 + ["M", "a", None]),
        "price_base": rng.choice(["V"] * 12 + ["Q", None]),
        "obs_status": rng.choice(["A", "B", 'with "quotes", and a comma', None]),
    }


def _random_csv_body(rng: random.Random) -> str | None:
    header = [*HEADER_NAMES, "NOTE, LONG"]
    header = rng.sample(header, len(header) - (rng.random() < 0.15))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.randrange(25)):
        fields = {
            name.upper(): value for name, value in _random_wage_series(rng).items()
        }
        fields["OBS_VALUE"] = rng.choice(
            ["..", "inf", "1e3", "12f", *(_random_amount(rng) for _ in range(16))]
        )
        fields["NOTE, LONG"] = rng.choice(["", '"', 'a,"b",\\'])
        row = [fields[name] for name in header]
        writer.writerow(
            rng.choices([row, row[:-1], [*row, "extra"], []], [20, 1, 1, 1])[0]
        )
    body = buffer.getvalue()
    return rng.choices(
        [body, body[: rng.randrange(len(body))], "\n" + body, "", None],
        [16, 3, 1, 1, 1],
    )[0]


def _random_bronze_row(rng: random.Random, row_id: int) -> dict:
    use_repeated_values = rng.random() < 0.25
    values = {
        column: 100.0 if use_repeated_values else _random_amount(rng)
        for column in VALUE_COLUMNS
    }
    if use_repeated_values:
        values["minimum_wage"] = rng.choice([None, NAN])
    return {
        "row_id": row_id,
        "country_iso3_code": rng.choice(CODES),
        "year": rng.choice([*YEARS, None]),
        **values,
    }


def _random_release(rng: random.Random, obs_id: int, metrics) -> dict:
    year = rng.choice(YEARS)
    return {
        "obs_id": obs_id,
        "metric": rng.choice([*metrics] * 8 + ["population"]),
        "year": year,
        "obs_value": _random_amount(rng),
        "published_at": datetime(
            year + rng.choice([1, 2]), rng.choice([1, 7]), 31, rng.choice([0, 23])
        ),
        "loaded_at": datetime(
            year + rng.choice([0, 1, 2, 3]), 9, 1, 0, 0, 0, rng.choice([0, 1])
        ),
    }
