-- uses: indicator_releases, wage_releases
WITH arrivals AS (
    SELECT metric, area_code, year, min(loaded_at) AS arrival
    FROM (
        SELECT metric, area_code, year, obs_value, loaded_at FROM indicator_releases
        UNION ALL
        SELECT metric, ref_area, year, obs_value, loaded_at FROM wage_releases WHERE is_annual
    )
    WHERE obs_value IS NOT NULL AND area_code <> ''
    GROUP BY ALL
)
SELECT metric, year, count(*) AS area_count,
       count(*) FILTER (arrival <= make_timestamp(year + 1, 9, 1, 0, 0, 0)) AS ready_after_one,
       count(*) FILTER (arrival <= make_timestamp(year + 2, 9, 1, 0, 0, 0)) AS ready_after_two,
       avg(arrival::DATE - make_date(year, 12, 31)) AS mean_lag_days,
       max(arrival::DATE - make_date(year, 12, 31))::INT AS max_lag_days
FROM arrivals
GROUP BY ALL
