"""Factories for input rows. All areas and figures in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count

from numeraire.domain import COUNTRY_CODE

WAGE_HEADER = "REF_AREA,UNIT_MEASURE,SEX,OBS_VALUE,OBS_STATUS,PAY_PERIOD,PRICE_BASE"
RUN_START = datetime(2026, 9, 1)

# IDs increase monotonically in row creation order.
_ids = count(1)


def make_area(
    area_code: str,
    display_name: str | None,
    currency: str = "USD",
    is_union: bool = False,
) -> dict:
    return {
        "area_code": area_code,
        "display_name": display_name,
        "currency": currency,
        "is_union": is_union,
    }


def make_price(year: int, usd_per_oz: float | None, usd_per_kg: float | None) -> dict:
    return {
        "price_id": next(_ids),
        "year": year,
        "usd_per_oz": usd_per_oz,
        "usd_per_kg": usd_per_kg,
    }


def make_quote(fetched_at: datetime, **fields) -> dict:
    return {
        "quote_id": next(_ids),
        "fetched_at": fetched_at,
        "body": json.dumps(fields),
    }


def make_response(metric: str, year: int, body: str | None) -> dict:
    return {
        "response_id": next(_ids),
        "metric": metric,
        "year": year,
        "fetched_at": RUN_START,
        "body": body,
    }


def make_indicator_body(**values: float | None) -> str:
    entries = [
        {
            "countryiso3code": country_code,
            "country": {"value": f"Land of {country_code}"},
            "value": value,
        }
        for country_code, value in values.items()
    ]
    return json.dumps([{"total": len(entries)}, entries])


def make_indicator_response(metric: str, year: int, **values: float | None) -> dict:
    return make_response(metric, year, make_indicator_body(**values))


def make_wage_body(*lines: str) -> str:
    """Build a CSV body of annual wages at current prices from ``area,unit,sex,value`` lines."""
    return "\n".join([WAGE_HEADER, *(f"{line},A,A,V" for line in lines)])


def make_wage_response(metric: str, year: int, *lines: str) -> dict:
    return make_response(metric, year, make_wage_body(*lines))


def make_bronze_row(
    country_code: str | None, year: int | None, **values: float | None
) -> dict:
    return {"row_id": next(_ids), COUNTRY_CODE: country_code, "year": year, **values}


def _make_release(metric: str, year: int, value: float | None) -> dict:
    timestamps = dict.fromkeys(["published_at", "loaded_at"], datetime(year + 1, 6, 1))
    return {
        "obs_id": next(_ids),
        "metric": metric,
        "year": year,
        "obs_value": value,
        **timestamps,
    }


def make_indicator_release(
    metric: str, area_code: str | None, year: int, value: float | None
) -> dict:
    return _make_release(metric, year, value) | {"area_code": area_code}


def make_wage_release(
    metric: str, area_code: str, year: int, value: float | None, unit: str = "USD"
) -> dict:
    series_key = {
        "ref_area": area_code,
        "unit_measure": unit,
        "sex": "TOTAL",
        "pay_period": "A",
        "price_base": "V",
    }
    return _make_release(metric, year, value) | series_key
