-- uses: gold_series
SELECT * FROM gold_series WHERE metric <> 'current_account_balance' AND dollars > 0
