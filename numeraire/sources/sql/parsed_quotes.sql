-- Each quote once, with its two prices where they are positive numbers.
SELECT DISTINCT quote_id, fetched_at, coalesce(json_type(document) = 'OBJECT', false) AS well_formed,
       CASE WHEN json_type(document, '$.prev_close_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN nullif(greatest(try_cast(document ->> '$.prev_close_price' AS DOUBLE), 0), 0)
       END AS previous_close,
       CASE WHEN json_type(document, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN nullif(greatest(try_cast(document ->> '$.price' AS DOUBLE), 0), 0)
       END AS price
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM price_quotes)
