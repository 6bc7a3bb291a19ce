-- The newest money indicators of countries, one row per metric and year.
-- uses: indicator_releases, countries
SELECT country_iso3_code, year, metric, obs_value
FROM indicator_releases JOIN countries ON area_code = country_iso3_code
WHERE metric IN ('gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance')
QUALIFY row_number() OVER (
    PARTITION BY metric, area_code, year ORDER BY published_at DESC, obs_id DESC) = 1
