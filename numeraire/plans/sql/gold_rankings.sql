-- uses: gold_series
WITH ranked AS (
    SELECT metric, year, country_iso3_code, gold_kg,
           rank() OVER (PARTITION BY metric, year ORDER BY dollars DESC) AS gold_rank,
           count(*) OVER (PARTITION BY metric, year) AS country_count
    FROM gold_series
)
SELECT latest.*, previous.gold_rank - latest.gold_rank AS places_gained
FROM ranked latest
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) previous USING (metric, year, country_iso3_code)
