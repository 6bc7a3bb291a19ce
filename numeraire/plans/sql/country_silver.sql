-- uses: country_panel, country_years, countries
SELECT country_iso3_code, year, country_name, minimum_wage, average_wage, gdp_ppp_dollars,
       gdp_ppp_per_capita_dollars, current_account_balance_dollars,
       list_count([minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
                   current_account_balance_dollars]) = 5 AS all_data_exist
FROM (
    FROM country_panel
    UNION ALL BY NAME
    FROM country_years ANTI JOIN country_panel USING (country_iso3_code, year)
)
JOIN countries USING (country_iso3_code)
