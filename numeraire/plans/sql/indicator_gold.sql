-- uses: indicator_silver, yearly_prices
SELECT metric, country_iso3_code, country_region, latest_value AS latest_dollars,
       previous_value AS previous_dollars, percentage_change AS percentage_change_in_dollars,
       latest_value / nullif(latest.usd_per_kg, 0) AS gold_kg,
       latest_value / nullif(latest.usd_per_oz, 0) AS gold_t_oz,
       previous_value / nullif(previous.usd_per_kg, 0) AS previous_gold_kg,
       previous_value / nullif(previous.usd_per_oz, 0) AS previous_gold_t_oz,
       (gold_kg / nullif(previous_gold_kg, 0) - 1) * 100 AS percentage_change_in_gold
FROM indicator_silver
JOIN yearly_prices latest ON latest.year = 2024
JOIN yearly_prices previous ON previous.year = 2023
