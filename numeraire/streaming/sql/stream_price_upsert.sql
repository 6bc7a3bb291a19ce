-- uses: parsed_quotes
SELECT year(fetched_at)::INT AS year, quote_id, previous_close AS usd_per_oz,
       previous_close * 31.1035 AS usd_per_kg
FROM parsed_quotes
WHERE previous_close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year(fetched_at) ORDER BY fetched_at DESC, quote_id DESC) = 1
