"""Domain definitions shared by all jobs: metrics, run schedule, gold unit conversions and publishing conventions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

COUNTRY_CODE = "country_iso3_code"

# Source wages are in local currency, indicators in dollars, and exchange rates in local currency per dollar.
WAGES = ("minimum_wage", "average_wage")
INDICATORS = ("gdp_ppp", "gdp_ppp_per_capita", "current_account_balance")
METRICS = WAGES + INDICATORS
EXCHANGE_RATE = "exchange_rate"

# Metrics for which ratios and logarithms are meaningful; a balance may be zero or negative.
LEVEL_METRICS = tuple(
    metric for metric in METRICS if metric != "current_account_balance"
)

# The column that holds each metric in a country history, where all five are in dollars.
WAGE_COLUMNS = {metric: metric for metric in WAGES}
INDICATOR_COLUMNS = {metric: f"{metric}_dollars" for metric in INDICATORS}
HISTORY_COLUMNS = WAGE_COLUMNS | INDICATOR_COLUMNS
VALUE_COLUMNS = tuple(HISTORY_COLUMNS.values())

# Areas whose wages are reported but never published.
EXCLUDED_WAGE_AREAS = ("ISR", "LVA", "CRI")

# Factors for converting price per ounce to price per kilogram. The published factor is grams per
# troy ounce, so it understates kilogram prices by about 3.3%.
PUBLISHED_KG_FACTOR = 31.1035
TRUE_KG_FACTOR = 1000 / 31.1034768

# A run starts on 1 September and publishes data for two years before the run year.
RUN_MONTH, RUN_DAY = 9, 1
PUBLISHING_LAG = 2
DEFAULT_RUN_YEAR = 2026
DEFAULT_LATEST_YEAR = DEFAULT_RUN_YEAR - PUBLISHING_LAG
FIRST_HISTORY_YEAR = 2000


@dataclass(frozen=True)
class Conventions:
    """Flags that correct the legacy publishing logic of the yearly tables; all disabled by default.

    Attributes:
        true_kilograms: derive every kilogram price from the ounce price with the correct factor,
            instead of using historical values that mix two factors.
        dependable_rates: use the currency union's rate, falling back to a member with a positive
            rate, instead of using the last entry even when its rate is missing.
        pair_wages_by_series: join each wage to the previous year's wage for the same sex and unit,
            instead of to every wage for the area, which causes join fan-out.
        wages_in_dollars: convert the summaries' ``<wage>_dollars`` column, which otherwise holds
            local currency, and keep the local amount in a separate column.
        panel_without_minimum_wage: add the latest year for every area that reports any metric, not
            only for those that report a minimum wage.
        keep_earlier_runs: persist each run's new year for use in all later runs. Otherwise that year is
            lost on the next run unless it has been added to the bronze history.
        countries_only: exclude world and regional aggregates from the indicator summaries.
    """

    true_kilograms: bool = False
    dependable_rates: bool = False
    pair_wages_by_series: bool = False
    wages_in_dollars: bool = False
    panel_without_minimum_wage: bool = False
    keep_earlier_runs: bool = False
    countries_only: bool = False

    @classmethod
    def with_corrections(cls, names: Iterable[str]) -> Conventions:
        return cls(**dict.fromkeys(names, True))

    @property
    def corrections(self) -> list[str]:
        return [name for name in CORRECTIONS if getattr(self, name)]

    @property
    def kg_factor(self) -> float:
        return TRUE_KG_FACTOR if self.true_kilograms else PUBLISHED_KG_FACTOR


CORRECTIONS = tuple(field.name for field in fields(Conventions))

AS_PUBLISHED = Conventions()
FULLY_CORRECTED = Conventions.with_corrections(CORRECTIONS)
