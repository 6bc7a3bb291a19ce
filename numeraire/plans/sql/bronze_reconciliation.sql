-- uses: country_series, country_indicators
SELECT country_iso3_code, year, metric, dollars AS bronze_value, obs_value AS source_value,
       CASE WHEN obs_value IS NULL THEN 'bronze_only'
            WHEN dollars IS NULL THEN 'source_only'
            WHEN abs(dollars - obs_value) * 100 > abs(obs_value) THEN 'differs' END AS finding
FROM (FROM country_series WHERE metric NOT LIKE '%wage')
FULL JOIN (FROM country_indicators WHERE obs_value IS NOT NULL) USING (country_iso3_code, year, metric)
WHERE finding IS NOT NULL
