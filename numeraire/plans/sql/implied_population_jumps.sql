-- uses: current_indicators
WITH years AS (
    SELECT area_code, year, whole.obs_value AS total, share.obs_value AS per_head, total / per_head AS population
    FROM (FROM current_indicators WHERE metric = 'gdp_ppp' AND obs_value > 0) whole
    JOIN (FROM current_indicators WHERE metric = 'gdp_ppp_per_capita' AND obs_value > 0) share USING (area_code, year)
)
SELECT latest.area_code, latest.year, latest.population, previous.population AS previous_population,
       if(abs(ln(latest.total / previous.total)) >= abs(ln(latest.per_head / previous.per_head)),
          'gdp_ppp', 'gdp_ppp_per_capita') AS suspect_metric
FROM years latest
JOIN years previous ON previous.area_code = latest.area_code AND previous.year = latest.year - 1
WHERE latest.population >= 1.5 * previous.population OR previous.population >= 1.5 * latest.population
