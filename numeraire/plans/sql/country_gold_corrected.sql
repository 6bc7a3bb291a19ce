-- uses: dependably_rated_wages, indicator_pairs, country_years, countries, true_prices
WITH figures AS (
    SELECT metric, ref_area AS country_iso3_code, dollars
    FROM dependably_rated_wages
    WHERE year = 2024
    QUALIFY row_number() OVER (PARTITION BY metric, ref_area ORDER BY response_id DESC, line_no DESC) = 1
    UNION ALL
    SELECT metric, country_iso3_code, latest_value FROM indicator_pairs
), panel AS (
    SELECT country_iso3_code, 2024 AS year,
           max(dollars) FILTER (metric = 'minimum_wage') AS minimum_wage,
           max(dollars) FILTER (metric = 'average_wage') AS average_wage,
           max(dollars) FILTER (metric = 'gdp_ppp') AS gdp_ppp_dollars,
           max(dollars) FILTER (metric = 'gdp_ppp_per_capita') AS gdp_ppp_per_capita_dollars,
           max(dollars) FILTER (metric = 'current_account_balance') AS current_account_balance_dollars
    FROM figures
    GROUP BY country_iso3_code
)
SELECT country_iso3_code, year, country_name, minimum_wage AS minimum_wage_dollars,
       average_wage AS average_wage_dollars, gdp_ppp_dollars, gdp_ppp_per_capita_dollars,
       current_account_balance_dollars, usd_per_oz, usd_per_kg,
       minimum_wage / nullif(usd_per_kg, 0) AS minimum_wage_gold,
       average_wage / nullif(usd_per_kg, 0) AS average_wage_gold,
       gdp_ppp_dollars / nullif(usd_per_kg, 0) AS gdp_ppp_gold,
       gdp_ppp_per_capita_dollars / nullif(usd_per_kg, 0) AS gdp_ppp_per_capita_gold,
       current_account_balance_dollars / nullif(usd_per_kg, 0) AS current_account_balance_gold
FROM (FROM panel UNION ALL BY NAME FROM country_years ANTI JOIN panel USING (country_iso3_code, year))
JOIN countries USING (country_iso3_code)
JOIN true_prices USING (year)
