-- uses: indicator_releases, current_indicators
SELECT metric, area_code, year, year + 2 AS run_year, known.obs_value AS value_then,
       today.obs_value AS value_now, value_then IS DISTINCT FROM value_now AS revised
FROM indicator_releases known JOIN current_indicators today USING (metric, area_code, year)
WHERE loaded_at <= make_timestamp(year + 2, 9, 1, 0, 0, 0)
QUALIFY row_number() OVER (
    PARTITION BY metric, area_code, year ORDER BY published_at DESC, obs_id DESC) = 1
