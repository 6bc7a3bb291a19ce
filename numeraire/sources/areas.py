"""Seed data for the ``areas`` table in a new installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from numeraire.frames import literal_rows
from numeraire.sources.tables import SCHEMAS

# Areas in the standard publication: ISO 3166 code, ISO 4217 currency and display name. Table names are
# derived from display names, so spelling matters. Areas without a display name only report a rate.
STANDARD_AREAS = """
AUS AUD Australia
AUT EUR Austria
BEL EUR Belgium
BRA BRL Brazil
CAN CAD Canada
CHL CLP Chile
CHN CNY China
COL COP Colombia
CRI CRC
CZE CZK Czechia
DNK DKK Denmark
EST EUR Estonia
EMU EUR Euro Area
FIN EUR Finland
FRA EUR France
DEU EUR Germany
GRC EUR Greece
HUN HUF Hungary
ISL ISK Iceland
IND INR India
IDN IDR Indonesia
IRL EUR Ireland
ITA EUR Italy
JPN JPY Japan
KOR KRW korea_rep
LVA EUR
LTU EUR Lithuania
LUX EUR Luxembourg
MEX MXN Mexico
NLD EUR Netherlands
NZL NZD New Zealand
NOR NOK Norway
PER PEN Peru
POL PLN Poland
PRT EUR Portugal
ROU RON Romania
RUS RUB Russian Federation
SGP SGD Singapore
SVK EUR Slovak Republic
SVN EUR Slovenia
ZAF ZAR South Africa
ESP EUR Spain
SWE SEK Sweden
CHE CHF Switzerland
THA THB
TUR TRY Turkiye
GBR GBP United Kingdom
USA USD United States
"""
STANDARD_UNIONS = ("EMU",)


def build_standard_areas(spark: SparkSession) -> DataFrame:
    lines = map(str.split, STANDARD_AREAS.strip().splitlines())
    rows = [
        (code, " ".join(name_parts) or None, currency, code in STANDARD_UNIONS)
        for code, currency, *name_parts in lines
    ]
    return literal_rows(spark, rows, SCHEMAS["areas"])
