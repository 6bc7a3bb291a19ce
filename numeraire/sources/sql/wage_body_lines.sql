-- The header (line 0) and every non-empty later line of each wage response, cut into fields.
SELECT response_id,
       (row_number() OVER (PARTITION BY response_id ORDER BY place) - 1)::INT AS line_no,
       [CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field[2:], '"$', ''), '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)] AS fields
FROM (
    SELECT response_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT response_id, regexp_split_to_array(body, '\r?\n') AS lines FROM wage_responses)
)
WHERE place = 1 OR line <> ''
