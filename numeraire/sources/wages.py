"""Parse wage service responses: SDMX-style CSV whose columns vary between responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from numeraire.frames import with_column_once
from numeraire.functions import csv_text

# Header fields required for a body to be readable; each becomes a lowercase column.
HEADER_NAMES = (
    "REF_AREA",
    "UNIT_MEASURE",
    "SEX",
    "PAY_PERIOD",
    "PRICE_BASE",
    "OBS_VALUE",
    "OBS_STATUS",
)

# Deduplication order: the last line for a wage observation takes precedence.
LINE_ORDER = ("response_id", "line_no")

_RESPONSE_COLUMNS = ("response_id", "metric", "year")


def split_wage_bodies(responses: DataFrame) -> DataFrame:
    """Explode bodies into one row per non-empty data line, with its ``fields`` and an ``accepted`` flag.

    A body that is unreadable or has no data lines produces one row with a null ``line_no``, so that every
    response is accounted for. ``positions`` holds the 1-based header position of each required column.
    """
    body = F.coalesce("body", F.lit(""))
    lines = F.col("lines")
    header = F.col("header")
    data_lines = F.array_remove(F.slice(lines, 2, F.array_size(lines)), "")
    return (
        responses.withColumn("lines", csv_text.split_lines(body))
        .transform(
            with_column_once,
            "header",
            F.transform(csv_text.split_raw_fields(F.get(lines, 0)), csv_text.unquote),
        )
        .withColumn(
            "positions",
            F.array(*(F.array_position(header, name) for name in HEADER_NAMES)),
        )
        .withColumns(
            {
                "has_body": body != "",
                "readable": F.array_min("positions") > 0,
                "width": F.array_size(header),
            }
        )
        .select(
            *_RESPONSE_COLUMNS,
            "has_body",
            "readable",
            "width",
            "positions",
            F.posexplode_outer(F.when(F.col("readable"), data_lines)).alias(
                "offset", "line"
            ),
        )
        .transform(with_column_once, "fields", csv_text.split_raw_fields(F.col("line")))
        .withColumns(
            {
                "line_no": F.col("offset") + 1,
                "accepted": F.array_size("fields") == F.col("width"),
            }
        )
        .drop("offset", "line", "width")
    )


def select_accepted_wage_lines(lines_df: DataFrame) -> DataFrame:
    """Return typed rows for the lines whose field count matches the header, with null for missing values."""
    column_names = [name.lower() for name in HEADER_NAMES]
    fields = [
        csv_text.unquote(
            F.get("fields", F.col("positions")[index].cast("int") - 1)
        ).alias(name)
        for index, name in enumerate(column_names)
    ]
    typed_columns = {name: F.nullif(name, F.lit("")) for name in column_names}
    typed_columns["obs_value"] = csv_text.parse_number(F.col("obs_value"))
    return (
        lines_df.where("accepted")
        .select(*LINE_ORDER, "metric", "year", *fields)
        .withColumns(typed_columns)
    )


def parse_wage_lines(responses: DataFrame) -> DataFrame:
    """Parse each well-formed line into a typed row. Unreadable bodies produce no rows."""
    return select_accepted_wage_lines(split_wage_bodies(responses))


def line_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the accepted and rejected lines from ``split_wage_bodies``."""
    accepted = F.col("accepted")
    return [
        F.count_if(accepted).alias("accepted_lines"),
        F.count_if(~accepted).alias("rejected_lines"),
    ]


def summarize_wage_responses(responses: DataFrame) -> DataFrame:
    """Return the parse status and the accepted and rejected line counts for each response."""
    status = (
        F.when(~F.col("has_body"), "no_body")
        .when(~F.col("readable"), "bad_header")
        .when(F.col("rejected_lines") > 0, "partial")
        .when(F.col("accepted_lines") == 0, "empty")
        .otherwise("ok")
    )
    return (
        split_wage_bodies(responses)
        .groupBy(*_RESPONSE_COLUMNS, "has_body", "readable")
        .agg(*line_count_aggregates())
        .select(
            *_RESPONSE_COLUMNS,
            status.alias("status"),
            "accepted_lines",
            "rejected_lines",
        )
    )
