-- uses: landed_lines as detalle_pedidos_raw, silver_detalle_pedidos
SELECT * EXCLUDE (_ingested_at) FROM silver_detalle_pedidos
