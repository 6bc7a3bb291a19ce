"""Named data quality rules that either drop failing rows or only count them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from numeraire.domain import EXCLUDED_WAGE_AREAS, VALUE_COLUMNS


@dataclass(frozen=True)
class Expectation:
    """A SQL ``condition`` that rows should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: Literal["drop", "warn"] = "drop"

    @property
    def holds(self) -> Column:
        return F.expr(f"coalesce({self.condition}, false)")


class ExpectationResult(NamedTuple):
    """Pass and fail counts for one rule on a table's input rows, plus the number that passed all drop rules."""

    rule_name: str
    action: str
    passed: int
    failed: int
    rows_written: int


INDICATOR_RULES = (
    Expectation("latest_not_null", "latest_value IS NOT NULL"),
    Expectation("previous_not_null", "previous_value IS NOT NULL"),
)
WAGE_RULE = Expectation(
    "exchange_rate_not_null_and_exclude_countries",
    f"exchange_rate IS NOT NULL AND obs_value IS NOT NULL AND ref_area NOT IN {EXCLUDED_WAGE_AREAS}",
)
ALL_DATA_EXIST = Expectation(
    "all_data_exist",
    " AND ".join(f"{column} IS NOT NULL" for column in VALUE_COLUMNS),
    "warn",
)


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return a predicate that is true for rows that pass every rule with the ``drop`` action."""
    conditions = [rule.holds for rule in rules if rule.action == "drop"]
    return reduce(and_, conditions) if conditions else F.lit(True)


def failed_rule_names(rules: Sequence[Expectation]) -> Column:
    """Return the comma-separated names of the rules that a row fails."""
    return F.concat_ws(",", *(F.when(~rule.holds, rule.name) for rule in rules))


def count_outcomes(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_name``, ``action``, ``passed`` and ``failed`` per rule and group, computed in a single pass."""
    outcomes = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            F.count_if(rule.holds).alias("passed"),
            F.count_if(~rule.holds).alias("failed"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*by, F.inline("outcomes"))
    )


class ExpectationValidator:
    """Applies rules to a DataFrame and collects pass and fail counts while ``rows`` is being written.

    The counts are observed metrics and need no extra scan. Call ``outcomes`` only after an action on ``rows``.
    """

    def __init__(self, df: DataFrame, rules: Sequence[Expectation]):
        self._rules = rules
        self._observation = Observation()
        is_valid = passes_drop_rules(rules)
        counters = [
            F.count("*").alias("_candidates"),
            F.count_if(is_valid).alias("_kept"),
        ]
        counters += [F.count_if(rule.holds).alias(rule.name) for rule in rules]
        self.rows = df.observe(self._observation, *counters).where(is_valid)

    def outcomes(self) -> list[ExpectationResult]:
        counts = self._observation.get
        input_count = counts["_candidates"]
        valid_count = counts["_kept"]
        return [
            ExpectationResult(
                rule.name,
                rule.action,
                counts[rule.name],
                input_count - counts[rule.name],
                valid_count,
            )
            for rule in self._rules
        ]
