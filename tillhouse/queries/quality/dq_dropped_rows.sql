-- uses: broken_rules
WITH origins (tabla, clave, _source_file) AS (
    SELECT 'silver_clientes', customer_id, _source_file FROM first_customers
    UNION ALL SELECT 'silver_productos', product_id, _source_file FROM first_products
    UNION ALL SELECT 'silver_pedidos', order_id, _source_file FROM first_orders
    UNION ALL SELECT 'silver_detalle_pedidos', order_item_id, _source_file FROM first_lines
    UNION ALL SELECT 'fact_ventas', order_item_id, _source_file FROM first_lines
)
SELECT tabla, clave, string_agg(regla, ',' ORDER BY regla) AS reglas, _source_file
FROM broken_rules JOIN origins USING (tabla, clave)
WHERE severidad = 'drop'
GROUP BY ALL
