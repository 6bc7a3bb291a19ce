-- uses: wage_pairs
SELECT *
FROM wage_pairs
WHERE obs_value IS NOT NULL AND exchange_rate IS NOT NULL AND ref_area NOT IN ('ISR', 'LVA', 'CRI')
