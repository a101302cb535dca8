-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: silver_and_gold_rows
SELECT tabla, clave, monto_total, unnest(json_keys(fila)) AS columna, unnest(json_extract_string(fila, '$.*')) AS valor
FROM silver_and_gold_rows
WHERE tabla NOT LIKE 'silver%'
