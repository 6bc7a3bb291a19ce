-- uses: rated_wages, last_entries
WITH rates AS (
    SELECT currency, year, obs_value AS rate
    FROM last_entries JOIN areas ON area_code = country_iso3_code
    WHERE metric = 'exchange_rate' AND obs_value > 0
    QUALIFY row_number() OVER (PARTITION BY currency, year ORDER BY is_union DESC, area_code DESC) = 1
)
SELECT wage.* REPLACE (rate AS exchange_rate), obs_value / rate AS dollars
FROM rated_wages wage
LEFT JOIN rates ON rates.year = wage.year AND currency = regexp_extract(unit_measure, '^[^_]*')
