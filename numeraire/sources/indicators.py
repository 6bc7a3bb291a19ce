"""Parse indicator service responses: JSON arrays of the form ``[paging, [entry, ...]]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numeraire.domain import COUNTRY_CODE
from numeraire.functions import json_text
from numeraire.functions.money import finite_or_null

ENTRIES_SCHEMA = "array<struct<countryiso3code: string, country: struct<value: string>, value: variant>>"

# Deduplication order: the last entry for an observation takes precedence.
ENTRY_ORDER = ("response_id", "entry_no")


def parse_indicator_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, keeping all response columns except ``body``.

    Bodies with invalid JSON or an unexpected structure produce no rows.
    """
    entries = json_text.extract_path("[1]", ENTRIES_SCHEMA)
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return (
        json_text.with_parsed_json(responses, "body")
        .select(*passthrough_columns, F.posexplode(entries).alias("position", "entry"))
        .where(F.col("entry").isNotNull())
        .select(
            *passthrough_columns,
            (F.col("position") + 1).alias("entry_no"),
            F.nullif("entry.countryiso3code", F.lit("")).alias(COUNTRY_CODE),
            F.col("entry.country.value").alias("country_region"),
            finite_or_null(json_text.as_double(F.col("entry.value"))).alias(
                "obs_value"
            ),
        )
    )


def parse_entries_with_area_code(responses: DataFrame) -> DataFrame:
    """Parse entries and keep those with a non-null area code."""
    return parse_indicator_entries(responses).where(F.col(COUNTRY_CODE).isNotNull())


def summarize_indicator_responses(responses: DataFrame) -> DataFrame:
    """Return the parse status and the actual, declared and missing entry counts for each response."""
    entry_count = F.col("entry_count")
    declared_total = F.col("declared_total")
    status = (
        F.when(F.col("no_body"), "no_body")
        .when(F.col("not_json"), "not_json")
        .when(F.col("element_count") < 2, "error")
        .when(entry_count == 0, "empty")
        .when(declared_total > entry_count, "partial")
        .otherwise("ok")
    )
    response_stats = json_text.with_parsed_json(responses, "body").select(
        "response_id",
        "metric",
        "year",
        (F.coalesce("body", F.lit("")) == "").alias("no_body"),
        F.isnull("document").alias("not_json"),
        json_text.array_length("").alias("element_count"),
        json_text.array_length("[1]").cast("bigint").alias("entry_count"),
        json_text.as_bigint(json_text.extract_path("[0].total", "variant")).alias(
            "declared_total"
        ),
    )
    return response_stats.select(
        "response_id",
        "metric",
        "year",
        status.alias("status"),
        "entry_count",
        "declared_total",
    ).withColumn(
        "missing_entries",
        F.when(F.col("status") == "partial", declared_total - entry_count).otherwise(0),
    )
