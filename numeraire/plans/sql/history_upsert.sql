-- uses: country_years, current_indicator_columns
SELECT country_iso3_code, year, minimum_wage, average_wage,
       coalesce(fresh.gdp_ppp_dollars, kept.gdp_ppp_dollars) AS gdp_ppp_dollars,
       coalesce(fresh.gdp_ppp_per_capita_dollars, kept.gdp_ppp_per_capita_dollars)
           AS gdp_ppp_per_capita_dollars,
       coalesce(fresh.current_account_balance_dollars, kept.current_account_balance_dollars)
           AS current_account_balance_dollars,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN coalesce(
                nullif(fresh.gdp_ppp_dollars, kept.gdp_ppp_dollars),
                nullif(fresh.gdp_ppp_per_capita_dollars, kept.gdp_ppp_per_capita_dollars),
                nullif(fresh.current_account_balance_dollars, kept.current_account_balance_dollars)
            ) IS NOT NULL THEN 'updated'
            ELSE 'unchanged' END AS action
FROM country_years kept FULL JOIN current_indicator_columns fresh USING (country_iso3_code, year)
