-- uses: indicator_entries
SELECT currency, year, obs_value AS rate, area_code AS source_area,
       count(*) OVER (PARTITION BY currency, year) AS entry_count
FROM indicator_entries JOIN areas ON area_code = country_iso3_code
WHERE metric = 'exchange_rate'
QUALIFY row_number() OVER (PARTITION BY currency, year ORDER BY response_id DESC, entry_no DESC) = 1
