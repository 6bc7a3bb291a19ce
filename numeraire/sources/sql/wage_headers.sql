-- The headers that have all needed columns.
-- uses: wage_body_lines
SELECT response_id, fields AS header
FROM wage_body_lines
WHERE line_no = 0 AND list_has_all(
    fields, ['REF_AREA', 'UNIT_MEASURE', 'SEX', 'PAY_PERIOD', 'PRICE_BASE', 'OBS_VALUE', 'OBS_STATUS'])
