-- uses: last_entries
SELECT latest.metric, latest.country_iso3_code, latest.country_region,
       latest.obs_value AS latest_value, previous.obs_value AS previous_value,
       (latest_value - previous_value) / nullif(previous_value, 0) * 100 AS percentage_change
FROM last_entries latest
LEFT JOIN (FROM last_entries WHERE year = 2023) previous USING (metric, country_iso3_code)
WHERE latest.year = 2024
  AND latest.metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance')
