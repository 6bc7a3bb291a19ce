-- uses: country_indicators
SELECT country_iso3_code, year,
       max(obs_value) FILTER (metric = 'gdp_ppp') AS gdp_ppp_dollars,
       max(obs_value) FILTER (metric = 'gdp_ppp_per_capita') AS gdp_ppp_per_capita_dollars,
       max(obs_value) FILTER (metric = 'current_account_balance') AS current_account_balance_dollars
FROM country_indicators
WHERE obs_value IS NOT NULL
GROUP BY ALL
