-- uses: country_years, countries
SELECT country_iso3_code, year, country_name, minimum_wage, average_wage, gdp_ppp_dollars,
       gdp_ppp_per_capita_dollars, current_account_balance_dollars,
       CASE WHEN max(year) OVER (PARTITION BY country_iso3_code) > 2023 THEN 2 ELSE 1 END AS load_no
FROM country_years JOIN countries USING (country_iso3_code)
