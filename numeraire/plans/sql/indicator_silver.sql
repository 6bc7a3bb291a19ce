-- uses: indicator_pairs
SELECT * FROM indicator_pairs WHERE latest_value IS NOT NULL AND previous_value IS NOT NULL
