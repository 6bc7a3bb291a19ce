-- uses: wage_body_lines, wage_headers
SELECT * REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value)
FROM (
    SELECT response_id, line_no, metric, year,
           nullif(fields[list_position(header, 'REF_AREA')], '') AS ref_area,
           nullif(fields[list_position(header, 'UNIT_MEASURE')], '') AS unit_measure,
           nullif(fields[list_position(header, 'SEX')], '') AS sex,
           nullif(fields[list_position(header, 'PAY_PERIOD')], '') AS pay_period,
           nullif(fields[list_position(header, 'PRICE_BASE')], '') AS price_base,
           try_cast(fields[list_position(header, 'OBS_VALUE')] AS DOUBLE) AS obs_value,
           nullif(fields[list_position(header, 'OBS_STATUS')], '') AS obs_status
    FROM wage_responses JOIN wage_headers USING (response_id) JOIN wage_body_lines USING (response_id)
    WHERE line_no > 0 AND len(fields) = len(header)
)
