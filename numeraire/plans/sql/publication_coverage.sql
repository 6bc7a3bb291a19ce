-- uses: countries, indicator_gold, wage_gold, last_entries, rated_wages
WITH shown AS (
    SELECT country_iso3_code, metric, true AS is_shown FROM indicator_gold
    UNION
    SELECT regexp_extract(country_iso3_code, '^[^_]*'), metric, true FROM wage_gold
), reported AS (
    SELECT country_iso3_code, metric, if(obs_value IS NULL, 'no_value', 'no_previous_value') AS reason
    FROM last_entries
    WHERE year = 2024 AND metric NOT LIKE '%wage'
    UNION ALL
    SELECT regexp_extract(ref_area, '^[^_]*'), metric,
           CASE WHEN count(obs_value) = 0 THEN 'no_value'
                WHEN count(obs_value * exchange_rate) = 0 THEN 'no_rate'
                ELSE 'excluded' END
    FROM rated_wages
    WHERE year = 2024
    GROUP BY 1, 2
)
SELECT country_iso3_code, metric, if(is_shown, 'published', coalesce(reason, 'not_reported')) AS status
FROM (
    SELECT country_iso3_code,
           unnest(['minimum_wage', 'average_wage', 'gdp_ppp', 'gdp_ppp_per_capita', 'current_account_balance'])
               AS metric
    FROM countries
)
LEFT JOIN shown USING (country_iso3_code, metric)
LEFT JOIN reported USING (country_iso3_code, metric)
