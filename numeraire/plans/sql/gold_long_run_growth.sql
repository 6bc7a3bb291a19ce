-- uses: gold_levels
SELECT country_iso3_code, metric, min(year) AS first_year, max(year) AS last_year, count(*) AS year_count,
       pow(arg_max(dollars, year) / arg_min(dollars, year), 1 / (last_year - first_year))
           AS dollar_growth_factor,
       pow(arg_max(gold_kg, year) / arg_min(gold_kg, year), 1 / (last_year - first_year))
           AS gold_growth_factor
FROM gold_levels
GROUP BY country_iso3_code, metric
HAVING year_count >= 2
