-- uses: wage_csv_ingest, fx_by_currency
SELECT line.*, fx.rate AS exchange_rate
FROM wage_csv_ingest line
LEFT JOIN fx_by_currency fx
       ON fx.year = line.year AND fx.currency = regexp_extract(unit_measure, '^[^_]*')
WHERE pay_period = 'A' AND price_base = 'V' AND metric IN ('minimum_wage', 'average_wage')
QUALIFY row_number() OVER (
    PARTITION BY metric, line.year, ref_area, unit_measure, sex
    ORDER BY response_id DESC, line_no DESC) = 1
