-- uses: gold_levels
WITH peaks AS (
    SELECT *, max(gold_kg) OVER (PARTITION BY country_iso3_code, metric ORDER BY year) AS peak_gold_kg
    FROM gold_levels
), troughs AS (
    SELECT country_iso3_code, metric, peak_gold_kg, year AS trough_year,
           gold_kg / peak_gold_kg AS remaining_share
    FROM peaks
    WHERE gold_kg < peak_gold_kg
    QUALIFY row_number() OVER (PARTITION BY country_iso3_code, metric ORDER BY remaining_share, year) = 1
)
SELECT country_iso3_code, metric, min(year) FILTER (gold_kg = peak_gold_kg) AS peak_year,
       peak_gold_kg, trough_year, remaining_share,
       min(year) FILTER (year > trough_year AND gold_kg >= peak_gold_kg) AS recovery_year
FROM troughs JOIN gold_levels USING (country_iso3_code, metric)
GROUP BY ALL
