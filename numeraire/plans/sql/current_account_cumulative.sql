-- uses: gold_series
SELECT country_iso3_code, year, gold_kg AS balance_gold_kg,
       sum(gold_kg) OVER (PARTITION BY country_iso3_code ORDER BY year) AS cumulative_gold_kg,
       row_number() OVER (PARTITION BY country_iso3_code, sign(dollars), streak ORDER BY year)::INT
           AS streak_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY country_iso3_code, sign(dollars) ORDER BY year) AS streak
    FROM gold_series
    WHERE metric = 'current_account_balance'
)
