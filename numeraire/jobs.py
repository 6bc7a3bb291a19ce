"""Registry of all jobs, by group and by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from numeraire.plans import (
    anomalies,
    currencies,
    exports,
    gate,
    gold,
    history,
    indicators,
    ingest,
    models,
    named_silver,
    prices,
    quality,
    silver,
    takeover,
    trends,
    wages,
    yearly,
)
from numeraire.streaming.countries import stream_country_gold
from numeraire.streaming.indicators import stream_indicator_ingest, stream_indicator_yoy
from numeraire.streaming.prices import stream_price_daily_bars, stream_price_upsert
from numeraire.streaming.wages import stream_expectation_counts, stream_wage_usd

Job = Callable[..., DataFrame]

GROUPS: dict[str, tuple[Job, ...]] = {
    "The yearly publication": (
        yearly.yearly_refresh,
        prices.gold_price_append,
        silver.silver_refresh,
        silver.indicator_silver,
        silver.wage_silver,
        silver.country_panel,
        silver.country_silver,
        named_silver.silver_catalog,
        gold.gold_publish,
        gold.indicator_gold,
        gold.wage_gold,
        gold.country_gold,
        gold.wage_gold_corrected,
        gold.country_gold_corrected,
        gate.gated_publish,
        gate.publication_gate,
        exports.published_table_export,
        exports.database_publish,
        exports.country_series_export,
    ),
    "Landed responses": (
        ingest.indicator_json_ingest,
        ingest.wage_csv_ingest,
        ingest.price_quote_ingest,
        ingest.response_audit,
        ingest.wage_response_audit,
        ingest.run_change_feed,
    ),
    "Stored histories": (
        history.country_dim,
        takeover.country_tables_import,
        history.bronze_consolidate,
        history.history_upsert,
        history.country_selective_rewrite,
        history.history_backfill,
    ),
    "Gold prices and exchange rates": (
        prices.price_upsert,
        prices.gold_price_yearly_average,
        prices.price_history_restated,
        currencies.fx_by_currency,
        currencies.fx_preferred_rate,
        currencies.fx_conflicts,
        currencies.fx_carry_forward,
        currencies.gold_price_local_currency,
        currencies.currency_area_totals,
    ),
    "Release archives": (
        indicators.indicator_yoy,
        indicators.indicator_gold_by_year,
        indicators.indicator_revisions,
        indicators.indicator_as_of_run,
        indicators.release_timeliness,
        indicators.approx_reporting_areas,
        wages.wage_usd,
        wages.wage_gold_by_year,
        wages.wage_yoy_by_series,
        wages.wage_change_decomposition,
        wages.wage_ratios,
    ),
    "Data quality": (
        quality.publication_coverage,
        quality.indicator_quarantine,
        quality.wage_quarantine,
        quality.country_completeness,
        quality.history_gaps,
        quality.bronze_reconciliation,
        quality.unknown_area_codes,
        anomalies.indicator_spikes,
        anomalies.implied_population_jumps,
        anomalies.growth_outlier_clipping,
        anomalies.series_break_detection,
    ),
    "Trends and models": (
        trends.gold_rankings,
        trends.approx_gold_quantiles,
        trends.gold_index_rebased,
        trends.gold_long_run_growth,
        trends.gold_drawdown,
        trends.latest_known_values,
        trends.history_interpolated,
        trends.current_account_cumulative,
        models.gold_trend_nowcast,
        models.country_year_effects,
        models.country_peers,
        models.country_growth_clusters,
        models.wage_imputation_model,
    ),
    "Streams": (
        stream_indicator_ingest,
        stream_indicator_yoy,
        stream_wage_usd,
        stream_expectation_counts,
        stream_price_upsert,
        stream_price_daily_bars,
        stream_country_gold,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}
