-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: dashboard_refresh
SELECT dataset AS tabla, 'dashboard' AS capa, filas, ventas FROM dashboard_refresh
UNION ALL SELECT 'bronze_clientes', 'bronze', count(*), NULL FROM clientes_raw
UNION ALL SELECT 'bronze_productos', 'bronze', count(*), NULL FROM productos_raw
UNION ALL SELECT 'bronze_pedidos', 'bronze', count(*), NULL FROM pedidos_raw
UNION ALL SELECT 'bronze_detalle_pedidos', 'bronze', count(*), NULL FROM detalle_pedidos_raw
UNION ALL SELECT 'silver_clientes', 'silver', count(*), NULL FROM silver_clientes
UNION ALL SELECT 'silver_productos', 'silver', count(*), NULL FROM silver_productos
UNION ALL SELECT 'silver_pedidos', 'silver', count(*), NULL FROM silver_pedidos
UNION ALL SELECT 'silver_detalle_pedidos', 'silver', count(*), NULL FROM silver_detalle_pedidos
UNION ALL SELECT 'dim_cliente', 'gold', count(*), NULL FROM dim_cliente
UNION ALL SELECT 'dim_producto', 'gold', count(*), NULL FROM dim_producto
UNION ALL SELECT 'dim_fecha', 'gold', count(*), NULL FROM dim_fecha
UNION ALL SELECT 'fact_ventas', 'gold', count(*), sum(monto_total) FROM fact_ventas
