-- uses: wage_releases
SELECT obs_id, metric, ref_area, unit_measure, sex, year, currency, obs_value AS wage_local
FROM wage_releases
WHERE is_annual AND ref_area IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY metric, ref_area, unit_measure, sex, year ORDER BY published_at DESC, obs_id DESC) = 1
