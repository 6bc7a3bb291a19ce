-- uses: indicator_yoy
SELECT *
FROM indicator_yoy
WHERE metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance')
  AND latest_value IS NOT NULL AND previous_value IS NOT NULL
