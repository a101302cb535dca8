-- uses: landed_lines
SELECT * EXCLUDE (_ingested_at) FROM landed_lines
