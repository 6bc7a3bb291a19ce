-- uses: wage_silver, countries, yearly_prices
SELECT metric, ref_area AS country_iso3_code, country_region, obs_value AS wage_dollars,
       obs_value / nullif(exchange_rate, 0) / nullif(latest.usd_per_kg, 0) AS gold_kg,
       (gold_kg / nullif(previous_year_obs_value / nullif(previous_year_exchange_rate, 0)
                         / nullif(previous.usd_per_kg, 0), 0) - 1) * 100
           AS percentage_change_from_past_year
FROM wage_silver
JOIN countries ON countries.country_iso3_code = regexp_extract(ref_area, '^[^_]*')
JOIN yearly_prices latest ON latest.year = 2024
JOIN yearly_prices previous ON previous.year = 2023
