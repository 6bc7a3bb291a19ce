-- uses: country_series, yearly_prices
WITH wanted AS (
    SELECT country_iso3_code, metric, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM country_series
    GROUP BY country_iso3_code, metric
), filled AS (
    SELECT wanted.*,
           CASE WHEN earlier.year = later.year THEN earlier.dollars
                ELSE earlier.dollars + (later.dollars - earlier.dollars) * (wanted.year - earlier.year)
                                       / (later.year - earlier.year) END AS dollars,
           earlier.year <> later.year AS is_filled
    FROM wanted
    ASOF JOIN country_series earlier ON wanted.country_iso3_code = earlier.country_iso3_code
         AND wanted.metric = earlier.metric AND wanted.year >= earlier.year
    ASOF JOIN country_series later ON wanted.country_iso3_code = later.country_iso3_code
         AND wanted.metric = later.metric AND wanted.year <= later.year
)
SELECT filled.*, CASE WHEN usd_per_kg > 0 THEN dollars / usd_per_kg END AS gold_kg
FROM filled LEFT JOIN yearly_prices USING (year)
