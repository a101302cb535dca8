-- uses: landed_products
SELECT * EXCLUDE (_ingested_at) FROM landed_products
