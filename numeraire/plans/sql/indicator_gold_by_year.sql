-- uses: current_indicators, yearly_prices
WITH restated AS (
    SELECT metric, area_code, year, obs_value AS dollars,
           obs_value / nullif(usd_per_kg, 0) AS gold_kg, obs_value / nullif(usd_per_oz, 0) AS gold_t_oz,
           obs_value / (SELECT nullif(usd_per_kg, 0) FROM yearly_prices WHERE year = 2024)
               AS pinned_gold_kg
    FROM current_indicators JOIN yearly_prices USING (year)
    WHERE obs_value IS NOT NULL AND metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance')
)
SELECT latest.*, (latest.gold_kg / nullif(previous.gold_kg, 0) - 1) * 100 AS percentage_change_in_gold
FROM restated latest
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM restated) previous USING (metric, area_code, year)
