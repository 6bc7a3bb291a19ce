-- uses: current_indicators
SELECT metric, area_code, year, latest.obs_value AS latest_value, previous.obs_value AS previous_value,
       (latest_value - previous_value) / nullif(previous_value, 0) * 100 AS percentage_change
FROM current_indicators latest
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM current_indicators) previous
     USING (metric, area_code, year)
