-- uses: gold_levels
WITH bases AS (
    SELECT country_iso3_code, metric, min(year) AS base_year,
           arg_min(dollars, year) AS base_dollars, arg_min(gold_kg, year) AS base_kg
    FROM gold_levels
    GROUP BY ALL
)
SELECT country_iso3_code, metric, own.year, base_year,
       100 * own.dollars / base_dollars AS dollar_index, 100 * own.gold_kg / base_kg AS gold_index,
       avg(100 * recent.gold_kg / base_kg) AS gold_index_5y
FROM gold_levels own
JOIN bases USING (country_iso3_code, metric)
JOIN gold_levels recent USING (country_iso3_code, metric)
WHERE recent.year BETWEEN own.year - 4 AND own.year
GROUP BY ALL
