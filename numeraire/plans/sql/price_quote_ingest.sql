-- uses: parsed_quotes
SELECT quote_id, fetched_at::DATE AS quote_date,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN previous_close IS NULL THEN 'no_price'
            ELSE 'ok' END AS status,
       previous_close AS usd_per_oz, previous_close * 31.1035 AS usd_per_kg
FROM parsed_quotes
