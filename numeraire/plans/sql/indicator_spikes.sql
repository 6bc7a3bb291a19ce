-- uses: current_indicators
WITH positive AS (FROM current_indicators WHERE obs_value > 0)
SELECT metric, area_code, year, obs_value, previous_value, next_value,
       CASE WHEN obs_value >= 10 * greatest(previous_value, next_value) THEN 'up'
            WHEN least(previous_value, next_value) >= 10 * obs_value THEN 'down' END AS direction,
       sqrt(previous_value * next_value) AS expected_value
FROM positive
JOIN (SELECT metric, area_code, year + 1 AS year, obs_value AS previous_value FROM positive)
     USING (metric, area_code, year)
JOIN (SELECT metric, area_code, year - 1 AS year, obs_value AS next_value FROM positive)
     USING (metric, area_code, year)
WHERE metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'exchange_rate') AND direction IS NOT NULL
