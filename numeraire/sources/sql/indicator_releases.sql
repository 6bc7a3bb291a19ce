-- Each indicator release once, with null for NaN.
SELECT DISTINCT obs_id, metric, area_code, year, if(isfinite(obs_value), obs_value, NULL) AS obs_value,
       published_at, loaded_at
FROM indicator_observations
