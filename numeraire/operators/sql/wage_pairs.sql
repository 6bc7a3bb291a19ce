-- uses: rated_wages
SELECT latest.metric, latest.ref_area, latest.unit_measure, latest.sex, latest.obs_value,
       latest.obs_status, previous.obs_value AS previous_year_obs_value,
       previous.exchange_rate AS previous_year_exchange_rate, latest.exchange_rate
FROM rated_wages latest
LEFT JOIN (FROM rated_wages WHERE year = 2023) previous USING (metric, ref_area)
WHERE latest.year = 2024
