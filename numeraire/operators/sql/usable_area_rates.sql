-- uses: indicator_releases
SELECT currency, year, area_code, is_union, obs_value AS rate
FROM indicator_releases JOIN areas USING (area_code)
WHERE metric = 'exchange_rate'
QUALIFY row_number() OVER (PARTITION BY area_code, year ORDER BY published_at DESC, obs_id DESC) = 1
    AND obs_value > 0
