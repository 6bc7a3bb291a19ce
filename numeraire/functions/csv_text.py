"""Parsing of CSV text stored in a column.

``from_csv`` requires one schema for all rows, but here each response body has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from numeraire.functions.money import finite_or_null

# Matches a comma and the following field; an unterminated quote extends to the end of the line.
# Possessive quantifiers prevent backtracking and deep recursion on long free-text fields.
_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_ENCLOSING_QUOTES = r'\A"|"\z'
_DECIMAL = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping empty ones. LF and CRLF end a line even inside quotes."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields without unquoting them."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD))
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _ENCLOSING_QUOTES, ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_number(field: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN`` and ``12f``."""
    return F.when(field.rlike(_DECIMAL), finite_or_null(field.try_cast("double")))
