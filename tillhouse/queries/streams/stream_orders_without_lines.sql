-- uses: silver_pedidos, silver_detalle_pedidos
SELECT *
FROM (
    SELECT order_id, customer_id, total_pedido, _source_modification_time + INTERVAL 48 HOUR AS vencimiento
    FROM silver_pedidos
) AS header
WHERE NOT EXISTS (
    FROM silver_detalle_pedidos WHERE order_id = header.order_id AND _source_modification_time <= vencimiento
)
