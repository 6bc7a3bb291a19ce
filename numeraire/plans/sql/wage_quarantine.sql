-- uses: current_wages, fx_preferred_rate
SELECT obs_id, metric, ref_area, unit_measure, sex, year, wage_local IS NULL AS no_value,
       rate IS NULL AS no_rate, ref_area IN ('ISR', 'LVA', 'CRI') AS excluded
FROM current_wages LEFT JOIN fx_preferred_rate USING (currency, year)
WHERE no_value OR no_rate OR excluded
