-- uses: wage_usd, yearly_prices
WITH priced AS (
    FROM wage_usd JOIN yearly_prices USING (year)
    WHERE wage_local > 0 AND exchange_rate > 0 AND usd_per_kg > 0
)
SELECT latest.metric, latest.ref_area, latest.unit_measure, latest.sex, latest.year,
       latest.wage_local / previous.wage_local AS pay_factor,
       previous.exchange_rate / latest.exchange_rate AS currency_factor,
       previous.usd_per_kg / latest.usd_per_kg AS price_factor,
       pay_factor * currency_factor * price_factor AS gold_factor
FROM priced latest
JOIN priced previous
  ON previous.metric = latest.metric AND previous.ref_area = latest.ref_area
 AND previous.unit_measure = latest.unit_measure
 AND previous.sex IS NOT DISTINCT FROM latest.sex AND previous.year = latest.year - 1
