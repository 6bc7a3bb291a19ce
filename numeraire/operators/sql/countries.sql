SELECT area_code AS country_iso3_code, display_name AS country_region,
       replace(lower(display_name), ' ', '_') AS country_name, currency, is_union
FROM areas
WHERE display_name IS NOT NULL
