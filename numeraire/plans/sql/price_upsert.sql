-- uses: yearly_prices, stream_price_upsert
SELECT year, usd_per_oz, usd_per_kg,
       CASE WHEN year IN (SELECT year FROM yearly_prices) THEN 'updated' ELSE 'inserted' END AS action
FROM stream_price_upsert
UNION ALL
SELECT *, 'kept' FROM yearly_prices ANTI JOIN stream_price_upsert USING (year)
