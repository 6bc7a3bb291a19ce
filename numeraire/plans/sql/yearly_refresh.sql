-- uses: gold_price_append, indicator_silver, wage_silver, country_silver, indicator_gold, wage_gold, country_gold
WITH metrics(metric) AS (
    VALUES ('minimum_wage'), ('average_wage'), ('gdp_ppp'), ('gdp_ppp_per_capita'),
           ('current_account_balance')
), stored(layer, table_name) AS (
    SELECT 'silver', metric || '_silver' FROM metrics
    UNION ALL SELECT 'gold', metric FROM metrics
    UNION ALL VALUES ('bronze', 'gold_prices'), ('silver', 'country_silver'), ('gold', 'country_data')
), figures(table_name, figure) AS (
    SELECT 'gold_prices', usd_per_kg FROM gold_price_append
    UNION ALL SELECT metric || '_silver', latest_value FROM indicator_silver
    UNION ALL SELECT metric || '_silver', obs_value FROM wage_silver
    UNION ALL SELECT 'country_silver', gdp_ppp_dollars FROM country_silver
    UNION ALL SELECT metric, gold_kg FROM indicator_gold
    UNION ALL SELECT metric, gold_kg FROM wage_gold
    UNION ALL SELECT 'country_data', gdp_ppp_gold FROM country_gold
)
SELECT layer, stored.table_name, count(figures.table_name) AS row_count,
       coalesce(sum(abs(figure)), 0) AS control_total
FROM stored LEFT JOIN figures USING (table_name)
GROUP BY ALL
