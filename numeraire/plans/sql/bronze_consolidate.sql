-- uses: bronze_rows, country_years
SELECT loaded.row_id, loaded.country_iso3_code, loaded.year,
       CASE WHEN loaded.country_iso3_code IS NULL OR loaded.year IS NULL THEN 'no_key'
            WHEN kept.row_id IS NULL THEN 'unknown_country'
            WHEN kept.row_id = loaded.row_id THEN 'kept'
            WHEN loaded.minimum_wage IS DISTINCT FROM kept.minimum_wage
              OR loaded.average_wage IS DISTINCT FROM kept.average_wage
              OR loaded.gdp_ppp_dollars IS DISTINCT FROM kept.gdp_ppp_dollars
              OR loaded.gdp_ppp_per_capita_dollars IS DISTINCT FROM kept.gdp_ppp_per_capita_dollars
              OR loaded.current_account_balance_dollars
                 IS DISTINCT FROM kept.current_account_balance_dollars THEN 'conflict'
            ELSE 'duplicate' END AS outcome,
       kept.row_id AS kept_row_id
FROM bronze_rows loaded LEFT JOIN country_years kept USING (country_iso3_code, year)
