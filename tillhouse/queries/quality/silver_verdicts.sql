-- uses: first_customers, first_products, first_orders, first_lines
WITH judged (tabla, clave, rules) AS (
    SELECT 'silver_clientes', customer_id, [
        ('customer_id_no_nulo', 'fail', customer_id IS NOT NULL),
        ('segmento_permitido', 'drop', segmento IN ('Retail', 'Premium')),
        ('email_formato_valido', 'warn', email SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')
    ] FROM first_customers
    UNION ALL
    SELECT 'silver_productos', product_id, [
        ('product_id_no_nulo', 'fail', product_id IS NOT NULL),
        ('precio_unitario_positivo', 'drop', precio_unitario > 0),
        ('stock_no_negativo', 'warn', stock_actual >= 0)
    ] FROM first_products
    UNION ALL
    SELECT 'silver_pedidos', order_id, [
        ('order_id_no_nulo', 'fail', order_id IS NOT NULL),
        ('estado_pedido_permitido', 'drop', estado_pedido IN ('completado', 'en_proceso', 'cancelado')),
        ('total_pedido_no_negativo', 'warn', total_pedido >= 0)
    ] FROM first_orders
    UNION ALL
    SELECT 'silver_detalle_pedidos', order_item_id, [
        ('order_item_id_no_nulo', 'fail', order_item_id IS NOT NULL),
        ('cantidad_positiva', 'drop', cantidad > 0),
        ('order_id_no_nulo', 'drop', order_id IS NOT NULL),
        ('product_id_no_nulo', 'drop', product_id IS NOT NULL),
        ('descuento_en_rango', 'warn', descuento BETWEEN 0 AND 1)
    ] FROM first_lines
)
SELECT tabla, clave, rule[1] AS regla, rule[2] AS severidad, rule[3] IS NOT TRUE AS broken
FROM (SELECT tabla, clave, unnest(rules) AS rule FROM judged)
