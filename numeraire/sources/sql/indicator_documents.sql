-- Indicator responses with their body as JSON, null unless it is valid.
SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document
FROM indicator_responses
