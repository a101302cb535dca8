-- uses: fact_ventas
SELECT 'fact_ventas' AS tabla, sales_key AS clave, to_json(t)::VARCHAR AS fila, NULL AS _source_file, monto_total
FROM fact_ventas AS t
UNION ALL SELECT 'dim_cliente', customer_key, to_json(t)::VARCHAR, NULL, NULL FROM dim_cliente AS t
UNION ALL SELECT 'dim_producto', product_key, to_json(t)::VARCHAR, NULL, NULL FROM dim_producto AS t
UNION ALL SELECT 'dim_fecha', date_key, to_json(t)::VARCHAR, NULL, NULL FROM dim_fecha AS t
UNION ALL SELECT 'silver_clientes', customer_id, to_json(t)::VARCHAR, _source_file, NULL FROM silver_clientes AS t
UNION ALL SELECT 'silver_productos', product_id, to_json(t)::VARCHAR, _source_file, NULL FROM silver_productos AS t
UNION ALL SELECT 'silver_pedidos', order_id, to_json(t)::VARCHAR, _source_file, NULL FROM silver_pedidos AS t
UNION ALL
SELECT 'silver_detalle_pedidos', order_item_id, to_json(t)::VARCHAR, _source_file, NULL FROM silver_detalle_pedidos AS t
