-- uses: bronze_rows, countries
SELECT *
FROM bronze_rows SEMI JOIN countries USING (country_iso3_code)
WHERE year IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY country_iso3_code, year)
