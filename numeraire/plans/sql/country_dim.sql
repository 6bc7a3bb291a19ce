SELECT area_code, display_name, currency, display_name IS NOT NULL AS tracked, slug,
       slug || '_silver' AS silver_table, slug || '_data' AS gold_table,
       count(slug) OVER (PARTITION BY slug) > 1 AS slug_clash,
       count(*) OVER (PARTITION BY currency) AS currency_area_count
FROM (SELECT *, replace(lower(display_name), ' ', '_') AS slug FROM areas)
