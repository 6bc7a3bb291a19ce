-- uses: country_years, countries, yearly_prices
WITH totals AS (
    SELECT year, CASE grouping(currency) WHEN 1 THEN 'all' ELSE 'currency' END AS scope, currency,
           count(*) AS country_count, sum(gdp_ppp_dollars) / max(usd_per_kg) AS gdp_gold_kg,
           sum(current_account_balance_dollars) / max(usd_per_kg) AS balance_gold_kg
    FROM country_years JOIN countries USING (country_iso3_code) JOIN yearly_prices USING (year)
    WHERE NOT is_union AND usd_per_kg > 0
    GROUP BY GROUPING SETS ((year, currency), (year))
)
SELECT totals.*, totals.gdp_gold_kg / nullif(overall.gdp_gold_kg, 0) AS gdp_share
FROM totals JOIN (FROM totals WHERE scope = 'all') overall USING (year)
