-- uses: rated_wages, indicator_pairs
WITH wages AS (
    SELECT metric, ref_area AS country_iso3_code, obs_value / nullif(exchange_rate, 0) AS dollars
    FROM rated_wages
    WHERE year = 2024 AND ref_area IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric, ref_area ORDER BY response_id DESC, line_no DESC) = 1
)
SELECT country_iso3_code, minimum.dollars AS minimum_wage, average.dollars AS average_wage,
       gdp.latest_value AS gdp_ppp_dollars, per_capita.latest_value AS gdp_ppp_per_capita_dollars,
       balance.latest_value AS current_account_balance_dollars, 2024 AS year
FROM (FROM wages WHERE metric = 'minimum_wage') minimum
LEFT JOIN (FROM wages WHERE metric = 'average_wage') average USING (country_iso3_code)
LEFT JOIN (FROM indicator_pairs WHERE metric = 'gdp_ppp') gdp USING (country_iso3_code)
LEFT JOIN (FROM indicator_pairs WHERE metric = 'gdp_ppp_per_capita') per_capita USING (country_iso3_code)
LEFT JOIN (FROM indicator_pairs WHERE metric = 'current_account_balance') balance USING (country_iso3_code)
