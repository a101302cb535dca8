-- uses: numbered_products
SELECT *, date_trunc('month', _source_modification_time AT TIME ZONE 'UTC')::DATE AS reported_in
FROM numbered_products
WHERE precio_unitario > 0 AND stock_actual IS NOT NULL
