-- uses: indicator_releases, wage_releases, countries
WITH mentions(source_table, code) AS (
    SELECT 'indicator_observations', area_code FROM indicator_releases
    UNION ALL SELECT 'wage_observations', regexp_extract(ref_area, '^[^_]*') FROM wage_releases
    UNION ALL SELECT 'country_bronze', country_iso3_code FROM country_bronze
), counted AS (
    SELECT source_table, code, upper(trim(code, ' ')) AS tidied, count(*) AS row_count
    FROM mentions ANTI JOIN countries ON code = country_iso3_code
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT source_table, code, row_count,
       CASE WHEN tidied <> code AND tidied IN (SELECT area_code FROM areas) THEN tidied END AS suggested_code,
       CASE WHEN tidied = '' THEN 'blank'
            WHEN code IN (SELECT area_code FROM areas) THEN 'untracked'
            WHEN tidied IN (SELECT area_code FROM areas) THEN 'misspelt'
            ELSE 'unlisted' END AS reason
FROM counted
