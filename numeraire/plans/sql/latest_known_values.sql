-- uses: countries, gold_series
SELECT country_iso3_code, metric, year, dollars, gold_kg, 2024 - year AS years_behind
FROM (
    SELECT country_iso3_code,
           unnest(['minimum_wage', 'average_wage', 'gdp_ppp', 'gdp_ppp_per_capita',
                   'current_account_balance']) AS metric
    FROM countries
)
LEFT JOIN (
    FROM gold_series WHERE year <= 2024
    QUALIFY year = max(year) OVER (PARTITION BY country_iso3_code, metric)
) USING (country_iso3_code, metric)
