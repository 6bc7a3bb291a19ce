-- uses: country_years, yearly_prices
SELECT country_iso3_code, year, row_id, usd_per_kg,
       minimum_wage / nullif(usd_per_kg, 0) AS minimum_wage_gold,
       average_wage / nullif(usd_per_kg, 0) AS average_wage_gold,
       gdp_ppp_dollars / nullif(usd_per_kg, 0) AS gdp_ppp_gold,
       gdp_ppp_per_capita_dollars / nullif(usd_per_kg, 0) AS gdp_ppp_per_capita_gold,
       current_account_balance_dollars / nullif(usd_per_kg, 0) AS current_account_balance_gold
FROM country_years JOIN yearly_prices USING (year)
