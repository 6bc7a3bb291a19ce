-- uses: last_entries
SELECT * FROM last_entries
