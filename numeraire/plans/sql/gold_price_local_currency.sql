-- uses: fx_preferred_rate, yearly_prices
WITH priced AS (
    SELECT currency, year, rate, rate * usd_per_oz AS local_per_oz
    FROM fx_preferred_rate JOIN yearly_prices USING (year)
    WHERE usd_per_oz > 0
)
SELECT latest.*, latest.local_per_oz / previous.local_per_oz AS change_factor
FROM priced latest
LEFT JOIN priced previous ON previous.currency = latest.currency AND previous.year = latest.year - 1
