-- uses: country_years
WITH wanted AS (
    SELECT country_iso3_code, unnest(generate_series(min(year), 2024))::INT AS year
    FROM country_years
    GROUP BY country_iso3_code
), absent AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_iso3_code ORDER BY year) AS stretch
    FROM wanted ANTI JOIN country_years USING (country_iso3_code, year)
)
SELECT country_iso3_code, min(year) AS first_year, max(year) AS last_year,
       count(*)::INT AS year_count, max(year) = 2024 AS is_trailing
FROM absent
GROUP BY country_iso3_code, stretch
