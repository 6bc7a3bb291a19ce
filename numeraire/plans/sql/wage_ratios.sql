-- uses: current_wages
SELECT ref_area, unit_measure, year,
       max(wage_local) FILTER (metric = 'minimum_wage' AND sex = 'TOTAL')
           / max(wage_local) FILTER (metric = 'average_wage' AND sex = 'TOTAL') AS minimum_to_average,
       max(wage_local) FILTER (metric = 'average_wage' AND sex = 'F')
           / max(wage_local) FILTER (metric = 'average_wage' AND sex = 'M') AS female_to_male
FROM current_wages
WHERE wage_local > 0 AND unit_measure IS NOT NULL
GROUP BY ref_area, unit_measure, year
HAVING minimum_to_average IS NOT NULL OR female_to_male IS NOT NULL
