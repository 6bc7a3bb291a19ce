-- uses: indicator_entries
WITH requests AS (
    SELECT DISTINCT metric, year, year(fetched_at)::INT AS run_year FROM indicator_responses
), seen AS (
    SELECT year(fetched_at)::INT AS run_year, metric, year, country_iso3_code, obs_value
    FROM indicator_entries
    WHERE country_iso3_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_year, metric, year, country_iso3_code
        ORDER BY response_id DESC, entry_no DESC) = 1
), compared AS (
    SELECT run_year, metric, year, country_iso3_code,
           earlier.obs_value AS old_value, later.obs_value AS new_value
    FROM seen later
    FULL JOIN (SELECT * REPLACE (run_year + 1 AS run_year) FROM seen) earlier
         USING (run_year, metric, year, country_iso3_code)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added'
               WHEN new_value IS NULL THEN 'removed'
               ELSE 'changed' END AS change_kind
FROM compared
SEMI JOIN (FROM requests INTERSECT SELECT metric, year, run_year + 1 FROM requests)
     USING (metric, year, run_year)
WHERE old_value IS DISTINCT FROM new_value
