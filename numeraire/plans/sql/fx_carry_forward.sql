-- uses: current_wages, fx_preferred_rate
SELECT obs_id, metric, ref_area, wage.year, wage.currency, wage_local, fx.year AS rate_year,
       rate AS exchange_rate, wage_local / rate AS wage_dollars
FROM current_wages wage
ASOF JOIN fx_preferred_rate fx ON wage.currency = fx.currency AND wage.year >= fx.year
WHERE wage_local IS NOT NULL AND fx.year <> wage.year
