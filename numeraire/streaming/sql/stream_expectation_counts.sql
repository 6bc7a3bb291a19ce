-- uses: wage_releases
SELECT metric, date_trunc('month', published_at)::DATE AS month_start, count(*) AS release_count,
       count(*) FILTER (obs_value IS NULL) AS no_value,
       count(*) FILTER (is_excluded) AS excluded,
       count(*) FILTER (NOT is_listed) AS unknown_currency,
       count(*) FILTER (obs_value IS NOT NULL AND NOT is_excluded AND is_listed) AS passed
FROM (
    SELECT *, (ref_area IN ('ISR', 'LVA', 'CRI')) IS TRUE AS is_excluded,
           (currency IN (SELECT currency FROM areas)) IS TRUE AS is_listed
    FROM wage_releases
)
GROUP BY ALL
