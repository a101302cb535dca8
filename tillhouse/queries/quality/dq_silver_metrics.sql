-- uses: silver_verdicts
SELECT tabla, regla, severidad, count(*) FILTER (NOT broken) AS cumplidas, count(*) FILTER (broken) AS incumplidas
FROM (VALUES
    ('silver_clientes', 'customer_id_no_nulo', 'fail'),
    ('silver_clientes', 'segmento_permitido', 'drop'),
    ('silver_clientes', 'email_formato_valido', 'warn'),
    ('silver_productos', 'product_id_no_nulo', 'fail'),
    ('silver_productos', 'precio_unitario_positivo', 'drop'),
    ('silver_productos', 'stock_no_negativo', 'warn'),
    ('silver_pedidos', 'order_id_no_nulo', 'fail'),
    ('silver_pedidos', 'estado_pedido_permitido', 'drop'),
    ('silver_pedidos', 'total_pedido_no_negativo', 'warn'),
    ('silver_detalle_pedidos', 'order_item_id_no_nulo', 'fail'),
    ('silver_detalle_pedidos', 'cantidad_positiva', 'drop'),
    ('silver_detalle_pedidos', 'order_id_no_nulo', 'drop'),
    ('silver_detalle_pedidos', 'product_id_no_nulo', 'drop'),
    ('silver_detalle_pedidos', 'descuento_en_rango', 'warn')
) AS rules (tabla, regla, severidad)
LEFT JOIN silver_verdicts USING (tabla, regla, severidad)
GROUP BY ALL
