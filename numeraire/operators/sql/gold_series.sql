-- uses: country_series, yearly_prices
SELECT country_series.*, dollars / usd_per_kg AS gold_kg
FROM country_series JOIN yearly_prices USING (year)
WHERE usd_per_kg > 0
