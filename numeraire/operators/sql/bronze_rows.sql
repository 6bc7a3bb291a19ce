-- The bronze history with null for NaN.
SELECT row_id, country_iso3_code, year,
       if(isfinite(minimum_wage), minimum_wage, NULL) AS minimum_wage,
       if(isfinite(average_wage), average_wage, NULL) AS average_wage,
       if(isfinite(gdp_ppp_dollars), gdp_ppp_dollars, NULL) AS gdp_ppp_dollars,
       if(isfinite(gdp_ppp_per_capita_dollars), gdp_ppp_per_capita_dollars, NULL) AS gdp_ppp_per_capita_dollars,
       if(isfinite(current_account_balance_dollars), current_account_balance_dollars, NULL)
           AS current_account_balance_dollars
FROM country_bronze
