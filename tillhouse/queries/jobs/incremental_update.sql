-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: fact_ventas
WITH
stored_since (tabla, since) AS (
    SELECT 'bronze_clientes', _source_modification_time FROM clientes_raw
    UNION ALL SELECT 'bronze_productos', _source_modification_time FROM productos_raw
    UNION ALL SELECT 'bronze_pedidos', _source_modification_time FROM pedidos_raw
    UNION ALL SELECT 'bronze_detalle_pedidos', _source_modification_time FROM detalle_pedidos_raw
    UNION ALL SELECT 'silver_clientes', _source_modification_time FROM silver_clientes
    UNION ALL SELECT 'silver_productos', _source_modification_time FROM silver_productos
    UNION ALL SELECT 'silver_pedidos', _source_modification_time FROM silver_pedidos
    UNION ALL SELECT 'silver_detalle_pedidos', _source_modification_time FROM silver_detalle_pedidos
    UNION ALL SELECT 'dim_cliente', _source_modification_time FROM silver_clientes
    UNION ALL SELECT 'dim_producto', _source_modification_time FROM silver_productos
    UNION ALL
    SELECT 'dim_fecha', min(_source_modification_time)
    FROM silver_pedidos
    WHERE fecha_pedido IS NOT NULL
    GROUP BY fecha_pedido
    UNION ALL
    SELECT 'fact_ventas', greatest(
        line._source_modification_time, header._source_modification_time,
        buyer._source_modification_time, product._source_modification_time
    )
    FROM fact_ventas AS sale
    JOIN silver_detalle_pedidos AS line USING (order_item_id)
    JOIN silver_pedidos AS header ON header.order_id = sale.order_id
    JOIN silver_clientes AS buyer ON buyer.customer_id = sale.customer_key
    JOIN silver_productos AS product ON product.product_id = sale.product_key
),
tables (tabla) AS (
    SELECT unnest([
        'bronze_clientes', 'bronze_productos', 'bronze_pedidos', 'bronze_detalle_pedidos',
        'silver_clientes', 'silver_productos', 'silver_pedidos', 'silver_detalle_pedidos',
        'dim_cliente', 'dim_producto', 'dim_fecha', 'fact_ventas'
    ])
),
counts AS (
    SELECT tabla, count(*) FILTER (since < TIMESTAMPTZ '2025-03-01 00:00:00+00') AS early, count(since) AS whole
    FROM tables LEFT JOIN stored_since USING (tabla)
    GROUP BY tabla
)
SELECT 1 AS actualizacion, tabla, early AS filas, early AS filas_nuevas FROM counts
UNION ALL SELECT 2, tabla, whole, whole - early FROM counts
UNION ALL SELECT 3, tabla, whole, 0 FROM counts
