-- uses: overwritten_files as landed_files
-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: fact_ventas
SELECT * FROM fact_ventas
