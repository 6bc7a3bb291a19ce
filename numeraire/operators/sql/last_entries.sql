-- uses: indicator_entries
SELECT metric, year, country_iso3_code, country_region, obs_value, response_id
FROM indicator_entries
WHERE country_iso3_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY metric, year, country_iso3_code ORDER BY response_id DESC, entry_no DESC) = 1
