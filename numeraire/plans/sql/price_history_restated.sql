-- uses: country_series, yearly_prices
SELECT country_iso3_code, year, metric, usd_per_oz * 1000 / 31.1034768 AS restated_usd_per_kg,
       dollars / restated_usd_per_kg AS restated_gold_kg,
       CASE WHEN usd_per_kg > 0 THEN dollars / usd_per_kg END AS stored_gold_kg,
       CASE WHEN usd_per_kg > 0 THEN usd_per_kg / restated_usd_per_kg END AS correction_factor
FROM country_series JOIN yearly_prices USING (year)
WHERE usd_per_oz > 0
