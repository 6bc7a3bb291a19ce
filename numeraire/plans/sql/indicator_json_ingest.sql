-- uses: indicator_entries
SELECT * EXCLUDE (fetched_at) FROM indicator_entries
