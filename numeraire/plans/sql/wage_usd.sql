-- uses: current_wages, fx_preferred_rate
SELECT metric, ref_area, unit_measure, sex, year, currency, wage_local,
       rate AS exchange_rate, wage_local / rate AS wage_dollars
FROM current_wages LEFT JOIN fx_preferred_rate USING (currency, year)
