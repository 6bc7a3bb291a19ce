-- uses: wage_body_lines, wage_headers
SELECT response_id, metric, year,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN accepted IS NULL THEN 'bad_header'
            WHEN rejected > 0 THEN 'partial'
            WHEN accepted = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(accepted, 0) AS accepted_lines, coalesce(rejected, 0) AS rejected_lines
FROM wage_responses
LEFT JOIN (
    SELECT response_id,
           count(*) FILTER (line_no > 0 AND len(fields) = len(header)) AS accepted,
           count(*) FILTER (len(fields) <> len(header)) AS rejected
    FROM wage_headers JOIN wage_body_lines USING (response_id)
    GROUP BY ALL
) USING (response_id)
