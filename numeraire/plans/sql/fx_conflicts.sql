-- uses: usable_area_rates
SELECT currency, year, count(*) AS area_count, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, median(rate) AS median_rate, max(rate) AS max_rate,
       max(rate) / min(rate) AS spread_ratio
FROM usable_area_rates
GROUP BY currency, year
HAVING distinct_rates > 1
