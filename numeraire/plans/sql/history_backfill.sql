-- uses: wage_releases, fx_preferred_rate, countries, current_indicator_columns
WITH wages AS (
    SELECT metric, ref_area AS country_iso3_code, year, obs_value / rate AS dollars
    FROM wage_releases LEFT JOIN fx_preferred_rate USING (currency, year)
    WHERE is_annual AND sex = 'TOTAL'
    QUALIFY row_number() OVER (
        PARTITION BY metric, ref_area, year ORDER BY published_at DESC, obs_id DESC) = 1
)
SELECT country_iso3_code, year, minimum.dollars AS minimum_wage, average.dollars AS average_wage,
       gdp_ppp_dollars, gdp_ppp_per_capita_dollars, current_account_balance_dollars
FROM (SELECT country_iso3_code, unnest(generate_series(2000, 2024))::INT AS year FROM countries)
LEFT JOIN (FROM wages WHERE metric = 'minimum_wage') minimum USING (country_iso3_code, year)
LEFT JOIN (FROM wages WHERE metric = 'average_wage') average USING (country_iso3_code, year)
LEFT JOIN current_indicator_columns USING (country_iso3_code, year)
