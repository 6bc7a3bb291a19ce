-- uses: indicator_documents
SELECT response_id, entry_no::INT AS entry_no, metric, year, fetched_at,
       nullif(entry ->> '$.countryiso3code', '') AS country_iso3_code,
       entry ->> '$.country.value' AS country_region,
       CASE WHEN json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(entry ->> '$.value' AS DOUBLE) END AS obs_value
FROM (
    SELECT response_id, metric, year, fetched_at,
           unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT *, json_extract(document, '$[1][*]') AS entries FROM indicator_documents)
)
WHERE json_type(entry) = 'OBJECT'
