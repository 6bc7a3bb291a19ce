-- uses: current_wages
SELECT latest.metric, latest.ref_area, latest.unit_measure, latest.sex, latest.year, latest.wage_local,
       previous.wage_local AS previous_local,
       (latest.wage_local - previous_local) / nullif(previous_local, 0) * 100 AS percentage_change,
       (SELECT count(*) FROM current_wages other
        WHERE other.metric = latest.metric AND other.ref_area = latest.ref_area
          AND other.year = latest.year - 1) AS area_matches
FROM current_wages latest
LEFT JOIN current_wages previous
       ON previous.metric = latest.metric AND previous.ref_area = latest.ref_area
      AND previous.unit_measure IS NOT DISTINCT FROM latest.unit_measure
      AND previous.sex IS NOT DISTINCT FROM latest.sex AND previous.year = latest.year - 1
