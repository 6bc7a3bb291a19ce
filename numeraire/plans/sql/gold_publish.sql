-- uses: indicator_gold, wage_gold, country_gold
SELECT metric AS table_name, country_iso3_code, 2024 AS year, metric, gold_kg FROM indicator_gold
UNION ALL
SELECT metric, country_iso3_code, 2024, metric, gold_kg FROM wage_gold
UNION ALL
SELECT country_name || '_data', country_iso3_code, year, replace(name, '_gold', ''), gold_kg
FROM country_gold UNPIVOT INCLUDE NULLS (gold_kg FOR name IN (
    minimum_wage_gold, average_wage_gold, gdp_ppp_gold, gdp_ppp_per_capita_gold,
    current_account_balance_gold))
