-- uses: gold_series, countries
SELECT country_iso3_code, metric, country_region, list(year ORDER BY year) AS years,
       list(dollars ORDER BY year) AS dollars, list(gold_kg ORDER BY year) AS gold_kg
FROM gold_series JOIN countries USING (country_iso3_code)
GROUP BY ALL
