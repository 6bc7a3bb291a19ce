-- uses: country_years
SELECT country_iso3_code, year, replace(name, '_dollars', '') AS metric, dollars
FROM country_years UNPIVOT (dollars FOR name IN (
    minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
    current_account_balance_dollars))
