-- uses: indicator_yoy
WITH RECURSIVE clipped AS (
    SELECT metric, year, count(*) AS area_count, 0 AS passes,
           list(ln(latest_value / previous_value)) AS growths
    FROM indicator_yoy
    WHERE metric IN ('gdp_ppp', 'gdp_ppp_per_capita') AND latest_value > 0 AND previous_value > 0
    GROUP BY metric, year
    UNION ALL
    SELECT metric, year, area_count, passes + 1,
           [growth FOR growth IN growths IF abs(growth - mean) <= 3 * deviation + 1e-13] AS remaining
    FROM (SELECT *, list_avg(growths) AS mean, list_stddev_pop(growths) AS deviation FROM clipped)
    WHERE greatest(list_max(growths) - mean, mean - list_min(growths)) > 3 * deviation + 1e-13
)
SELECT metric, year, area_count, len(growths) AS kept_count, passes AS rounds,
       exp(list_avg(growths)) AS typical_factor,
       exp(list_avg(growths) - 3 * list_stddev_pop(growths)) AS low_factor,
       exp(list_avg(growths) + 3 * list_stddev_pop(growths)) AS high_factor
FROM clipped
QUALIFY passes = max(passes) OVER (PARTITION BY metric, year)
