-- uses: indicator_pairs, indicator_silver, wage_pairs, wage_silver, country_silver
WITH rules(metric, rule_name, action) AS (
    VALUES ('gdp_ppp', 'latest_not_null', 'drop'),
           ('gdp_ppp', 'previous_not_null', 'drop'),
           ('gdp_ppp_per_capita', 'latest_not_null', 'drop'),
           ('gdp_ppp_per_capita', 'previous_not_null', 'drop'),
           ('current_account_balance', 'latest_not_null', 'drop'),
           ('current_account_balance', 'previous_not_null', 'drop'),
           ('minimum_wage', 'exchange_rate_not_null_and_exclude_countries', 'drop'),
           ('average_wage', 'exchange_rate_not_null_and_exclude_countries', 'drop'),
           ('country', 'all_data_exist', 'warn')
), checks(metric, rule_name, holds) AS (
    SELECT metric, 'latest_not_null', latest_value IS NOT NULL FROM indicator_pairs
    UNION ALL
    SELECT metric, 'previous_not_null', previous_value IS NOT NULL FROM indicator_pairs
    UNION ALL
    SELECT metric, 'exchange_rate_not_null_and_exclude_countries',
           (obs_value + exchange_rate IS NOT NULL AND ref_area NOT IN ('ISR', 'LVA', 'CRI')) IS TRUE
    FROM wage_pairs
    UNION ALL
    SELECT 'country', 'all_data_exist', all_data_exist FROM country_silver
), written AS (
    SELECT metric FROM indicator_silver
    UNION ALL SELECT metric FROM wage_silver
    UNION ALL SELECT 'country' FROM country_silver
)
SELECT metric || '_silver' AS table_name, rule_name, action,
       count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       coalesce(max(row_count), 0) AS rows_written
FROM rules
LEFT JOIN checks USING (metric, rule_name)
LEFT JOIN (SELECT metric, count(*) AS row_count FROM written GROUP BY metric) USING (metric)
GROUP BY ALL
