-- uses: wage_releases, fx_preferred_rate
SELECT obs_id, metric, ref_area, sex, year, currency, obs_value AS wage_local,
       rate AS exchange_rate, obs_value / rate AS wage_dollars
FROM wage_releases JOIN fx_preferred_rate USING (currency, year)
WHERE is_annual AND obs_value IS NOT NULL AND ref_area NOT IN ('ISR', 'LVA', 'CRI')
