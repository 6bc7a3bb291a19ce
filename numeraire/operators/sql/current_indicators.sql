-- uses: indicator_releases
SELECT metric, area_code, year, obs_value
FROM indicator_releases
WHERE area_code <> ''
QUALIFY row_number() OVER (
    PARTITION BY metric, area_code, year ORDER BY published_at DESC, obs_id DESC) = 1
