-- uses: wage_usd, countries, yearly_prices
SELECT metric, ref_area, unit_measure, sex, year, country_iso3_code, country_region, wage_local,
       wage_dollars, wage_dollars / nullif(usd_per_kg, 0) AS gold_kg
FROM wage_usd
JOIN countries ON country_iso3_code = regexp_extract(ref_area, '^[^_]*')
LEFT JOIN yearly_prices USING (year)
WHERE wage_dollars IS NOT NULL
