-- uses: parsed_quotes
SELECT price_id, year, if(isfinite(usd_per_oz), usd_per_oz, NULL) AS usd_per_oz,
       if(isfinite(usd_per_kg), usd_per_kg, NULL) AS usd_per_kg, false AS appended
FROM gold_prices
UNION ALL
SELECT (SELECT coalesce(max(price_id), 0) + 1 FROM gold_prices), 2026,
       previous_close, previous_close * 31.1035, true
FROM parsed_quotes
WHERE year(fetched_at) = 2026 AND previous_close IS NOT NULL
QUALIFY row_number() OVER (ORDER BY fetched_at DESC, quote_id DESC) = 1
