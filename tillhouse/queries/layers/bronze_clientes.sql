-- uses: landed_customers
SELECT * EXCLUDE (_ingested_at) FROM landed_customers
