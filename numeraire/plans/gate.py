"""Quality gate that blocks publishing a summary if its area coverage drops too far, e.g. after failed fetches."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from numeraire.domain import (
    AS_PUBLISHED,
    COUNTRY_CODE,
    DEFAULT_RUN_YEAR,
    METRICS,
    Conventions,
)
from numeraire.frames import union_all
from numeraire.plans.gold import publish
from numeraire.plans.published import from_published, gold_table, read_gold
from numeraire.plans.run import Run, exclusive_run
from numeraire.sinks.warehouse import GOLD, REPORTS, Warehouse, write_all
from numeraire.sources.tables import InputTables

# Staging layer for a run's summaries. Blocked summaries remain here for inspection.
OFFERED = "offered"
DECISIONS = "gate_decisions"
LOST_CODES = "gate_lost_codes"
REPLAY_FOLDER = "gate_replay"
ALLOWED_SHRINKAGE = 2.0

_DECISION_SCHEMA = "metric string, old_codes bigint, new_codes bigint, lost_codes bigint, decision string"

log = logging.getLogger(__name__)


def gated_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
    allowed_shrinkage: float = ALLOWED_SHRINKAGE,
) -> DataFrame:
    """Publish each summary unless its coverage is over ``allowed_shrinkage`` percent below the published one's.

    Coverage is the number of country codes with a ``gold_kg`` value. Returns each metric's ``decision``
    (``replaced`` or ``held``) with the published table's resulting row count and control total. The decisions
    and lost codes are also written as reports. Repeating the same run leaves the published tables unchanged.
    """
    with exclusive_run(spark, input_dir, output_dir, run_year, conventions) as run:
        publish(run, METRICS, layer=OFFERED)
        decisions = _evaluate_publish_gate(run, allowed_shrinkage)
        accepted_metrics = [
            row.metric for row in decisions.collect() if row.decision == "replaced"
        ]
        write_all(
            spark,
            {
                metric: partial(_publish_if_changed, run, metric)
                for metric in accepted_metrics
            },
        )

    totals = (
        union_all(
            read_gold(run.warehouse, metric).select("metric", "gold_kg")
            for metric in METRICS
        )
        .groupBy("metric")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.abs("gold_kg")).alias("control_total"),
        )
    )
    return decisions.join(totals, "metric", "left").fillna(0)


def publication_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
    conventions: Conventions = AS_PUBLISHED,
    allowed_shrinkage: float = ALLOWED_SHRINKAGE,
) -> DataFrame:
    """Replay last year's publication from the data fetched by then, and validate this year's against it.

    This is a dry run of ``gated_publish`` that writes to a separate directory under ``output_dir``.
    """
    replay_warehouse = Warehouse(
        spark, (Warehouse(spark, output_dir).root / REPLAY_FOLDER).uri
    )
    with replay_warehouse.exclusive("yearly"):
        historical_inputs = InputTables(spark, input_dir, fetched_before=run_year)
        publish(
            Run.start(historical_inputs, replay_warehouse, run_year - 1, conventions),
            METRICS,
        )
    return gated_publish(
        spark,
        input_dir,
        replay_warehouse.root.uri,
        run_year,
        conventions,
        allowed_shrinkage,
    )


def _evaluate_publish_gate(run: Run, allowed_shrinkage: float) -> DataFrame:
    tables = {
        (layer, metric): run.warehouse.table(layer, metric)
        for layer in (GOLD, OFFERED)
        for metric in METRICS
    }
    covered_codes = union_all(
        from_published(table.read(), metric).select(
            "metric", COUNTRY_CODE, "gold_kg", F.lit(layer).alias("layer")
        )
        for (layer, metric), table in tables.items()
        if table.exists()
    ).dropna()
    in_old, in_new = (F.bool_or(F.col("layer") == layer) for layer in (GOLD, OFFERED))
    coverage = covered_codes.groupBy("metric", COUNTRY_CODE).agg(
        in_old.alias("old"), in_new.alias("new"), (in_old & ~in_new).alias("lost")
    )
    run.warehouse.table(REPORTS, LOST_CODES).overwrite(
        coverage.where("lost").select("metric", COUNTRY_CODE), **run.stamp
    )

    count_rows = (
        coverage.groupBy("metric")
        .agg(*map(F.count_if, ("old", "new", "lost")))
        .collect()
    )
    counts = dict.fromkeys(METRICS, (0, 0, 0)) | {
        row.metric: row[1:] for row in count_rows
    }
    decisions = []
    for metric, (old_count, new_count, lost_count) in counts.items():
        is_blocked = 100 * new_count < (100 - allowed_shrinkage) * old_count
        if is_blocked:
            log.warning(
                "%s is held back: it covers %d codes instead of %d",
                metric,
                new_count,
                old_count,
            )
        decisions.append(
            (
                metric,
                old_count,
                new_count,
                lost_count,
                "held" if is_blocked else "replaced",
            )
        )
    return run.warehouse.report(DECISIONS, decisions, _DECISION_SCHEMA, **run.stamp)


def _publish_if_changed(run: Run, metric: str) -> None:
    published_table = gold_table(run.warehouse, metric)
    staged_df = run.warehouse.table(OFFERED, metric).read()
    # The run stamp does not include gold prices, so compare the rows even when the stamp matches.
    if (
        not run.has_written(published_table)
        or not staged_df.exceptAll(published_table.read()).isEmpty()
    ):
        published_table.overwrite(staged_df, **run.stamp)
