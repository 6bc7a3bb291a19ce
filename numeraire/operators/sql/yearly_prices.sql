SELECT year, if(isfinite(usd_per_oz), usd_per_oz, NULL) AS usd_per_oz,
       if(isfinite(usd_per_kg), usd_per_kg, NULL) AS usd_per_kg
FROM gold_prices
QUALIFY price_id = max(price_id) OVER (PARTITION BY year)
