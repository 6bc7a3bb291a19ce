-- uses: country_series, yearly_prices
SELECT country_iso3_code, metric, count(*) AS year_count,
       exp(regr_slope(ln(dollars), year)) AS trend_factor,
       exp(avg(ln(dollars)) + regr_slope(ln(dollars), year) * (2025 - avg(year))) AS predicted_dollars,
       predicted_dollars / (SELECT usd_per_kg FROM yearly_prices WHERE year = 2025 AND usd_per_kg > 0)
           AS predicted_gold_kg
FROM country_series
WHERE metric <> 'current_account_balance' AND dollars > 0
GROUP BY country_iso3_code, metric
HAVING year_count >= 5
