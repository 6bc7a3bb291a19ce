-- uses: countries, country_years
SELECT country_iso3_code, count(year) AS year_count,
       count(year) FILTER (is_complete) AS passed, count(year) FILTER (NOT is_complete) AS failed,
       count(year) - count(minimum_wage) AS missing_minimum_wage,
       count(year) - count(average_wage) AS missing_average_wage,
       count(year) - count(gdp_ppp_dollars) AS missing_gdp_ppp,
       count(year) - count(gdp_ppp_per_capita_dollars) AS missing_gdp_ppp_per_capita,
       count(year) - count(current_account_balance_dollars) AS missing_current_account_balance,
       max(year) FILTER (is_complete) AS last_complete_year
FROM countries
LEFT JOIN (
    SELECT *, list_count([minimum_wage, average_wage, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
                          current_account_balance_dollars]) = 5 AS is_complete
    FROM country_years
) USING (country_iso3_code)
GROUP BY ALL
