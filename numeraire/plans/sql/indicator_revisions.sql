-- uses: indicator_releases
WITH marked AS (
    SELECT *, row_number() OVER figure = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER figure AS is_new
    FROM indicator_releases
    WHERE area_code <> ''
    WINDOW figure AS (PARTITION BY metric, area_code, year ORDER BY published_at, obs_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
                  PARTITION BY metric, area_code, year ORDER BY published_at, obs_id)::INT AS version_no
    FROM marked
), versions AS (
    SELECT metric, area_code, year, version_no, max(obs_value) AS obs_value,
           count(*) AS release_count, min(published_at)::DATE AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY metric, area_code, year ORDER BY version_no) AS valid_to
FROM versions
