-- uses: indicator_documents
SELECT response_id, metric, year,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_array_length(document) < 2 THEN 'error'
            WHEN entry_count = 0 THEN 'empty'
            WHEN declared_total > entry_count THEN 'partial'
            ELSE 'ok' END AS status,
       entry_count, declared_total,
       CASE WHEN status = 'partial' THEN declared_total - entry_count ELSE 0 END AS missing_entries
FROM (
    SELECT *, coalesce(json_array_length(document, '$[1]'), 0)::BIGINT AS entry_count,
           CASE WHEN json_type(document, '$[0].total') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$[0].total' AS BIGINT) END AS declared_total
    FROM indicator_documents
)
