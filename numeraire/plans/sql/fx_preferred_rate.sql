-- uses: usable_area_rates
SELECT currency, year, rate, area_code AS source_area,
       count(*) OVER (PARTITION BY currency, year) AS area_count
FROM usable_area_rates
QUALIFY row_number() OVER (PARTITION BY currency, year ORDER BY is_union DESC, area_code DESC) = 1
