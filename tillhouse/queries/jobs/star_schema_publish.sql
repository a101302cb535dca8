-- uses: fact_ventas
SELECT * FROM (
    SELECT 'silver_clientes', 'silver', NULL, NULL, 11, count(*), count(DISTINCT customer_id)
    FROM silver_clientes
    UNION ALL
    SELECT 'silver_productos', 'silver', NULL, NULL, 10, count(*), count(DISTINCT product_id)
    FROM silver_productos
    UNION ALL
    SELECT 'silver_pedidos', 'silver', NULL, NULL, 9, count(*), count(DISTINCT order_id)
    FROM silver_pedidos
    UNION ALL
    SELECT 'silver_detalle_pedidos', 'silver', NULL, NULL, 9, count(*), count(DISTINCT order_item_id)
    FROM silver_detalle_pedidos
    UNION ALL
    SELECT 'dim_cliente', 'gold', 'dimension', NULL, 10, count(*), count(DISTINCT customer_key)
    FROM dim_cliente
    UNION ALL
    SELECT 'dim_producto', 'gold', 'dimension', NULL, 8, count(*), count(DISTINCT product_key)
    FROM dim_producto
    UNION ALL
    SELECT 'dim_fecha', 'gold', 'dimension', NULL, 10, count(*), count(DISTINCT date_key)
    FROM dim_fecha
    UNION ALL
    SELECT 'fact_ventas', 'gold', 'fact', 'order_item_id', 14, count(*), count(DISTINCT sales_key)
    FROM fact_ventas
) AS published (tabla, quality, model_role, grain, columnas, filas, claves)
