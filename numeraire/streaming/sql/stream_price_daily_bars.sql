-- uses: parsed_quotes
SELECT fetched_at::DATE AS quote_date, first(price ORDER BY fetched_at, quote_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY fetched_at, quote_id) AS close_price, count(*) AS quote_count
FROM parsed_quotes
WHERE price IS NOT NULL
GROUP BY ALL
