-- uses: indicator_yoy
SELECT metric, area_code, year, latest_value, previous_value,
       concat_ws(',', CASE WHEN latest_value IS NULL THEN 'latest_not_null' END,
                      CASE WHEN previous_value IS NULL THEN 'previous_not_null' END) AS failed_rules
FROM indicator_yoy
WHERE metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance') AND failed_rules <> ''
