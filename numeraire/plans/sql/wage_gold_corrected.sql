-- uses: dependably_rated_wages, countries, true_prices
WITH wages AS (
    SELECT *, dollars / nullif(usd_per_kg, 0) AS gold_kg FROM dependably_rated_wages JOIN true_prices USING (year)
)
SELECT latest.metric, latest.ref_area AS country_iso3_code, country_region, latest.dollars AS wage_dollars,
       latest.gold_kg, (latest.gold_kg / nullif(previous.gold_kg, 0) - 1) * 100 AS percentage_change_from_past_year,
       latest.obs_value AS wage_local
FROM wages latest
JOIN countries ON countries.country_iso3_code = regexp_extract(latest.ref_area, '^[^_]*')
LEFT JOIN (FROM wages WHERE year = 2023) previous
       ON previous.metric = latest.metric AND previous.ref_area = latest.ref_area
      AND previous.unit_measure = latest.unit_measure AND previous.sex IS NOT DISTINCT FROM latest.sex
WHERE latest.year = 2024 AND latest.dollars IS NOT NULL AND latest.ref_area NOT IN ('ISR', 'LVA', 'CRI')
