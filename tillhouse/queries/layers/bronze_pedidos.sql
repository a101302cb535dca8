-- uses: landed_orders
SELECT * EXCLUDE (_ingested_at) FROM landed_orders
