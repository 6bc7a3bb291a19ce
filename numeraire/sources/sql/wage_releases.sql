-- Each wage release once, with null for NaN and with its currency.
SELECT DISTINCT * REPLACE (if(isfinite(obs_value), obs_value, NULL) AS obs_value),
       regexp_extract(unit_measure, '^[^_]*') AS currency,
       pay_period = 'A' AND price_base = 'V' AS is_annual
FROM wage_observations
