"""Normalization of area codes, units and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_suffix(code: Column | str) -> Column:
    """Return the text before the first underscore, e.g. the currency in ``USD_PPP`` or the country in ``FRA_R1``."""
    return F.substring_index(code, "_", 1)


def slugify(name: Column | str) -> Column:
    """Lowercase a name and replace spaces with underscores for use in table names. Other characters are kept."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))
