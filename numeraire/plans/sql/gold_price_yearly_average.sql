-- uses: parsed_quotes, yearly_prices
WITH closes AS (
    SELECT year(fetched_at)::INT AS year, previous_close
    FROM parsed_quotes
    WHERE previous_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetched_at::DATE ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT year, count(*) AS day_count, avg(previous_close) AS mean_usd_per_oz,
       min(previous_close) AS min_usd_per_oz, max(previous_close) AS max_usd_per_oz,
       max(usd_per_oz) AS stored_usd_per_oz, max(usd_per_oz) / avg(previous_close) AS stored_to_mean
FROM closes LEFT JOIN yearly_prices USING (year)
GROUP BY year
