-- uses: yearly_prices
SELECT year, usd_per_oz, usd_per_oz * 1000 / 31.1034768 AS usd_per_kg FROM yearly_prices
