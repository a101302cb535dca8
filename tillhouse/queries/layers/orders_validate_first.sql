-- uses: numbered_orders, silver_pedidos
SELECT * EXCLUDE (_ingested_at, arrival), order_id NOT IN (SELECT order_id FROM silver_pedidos) AS recuperado
FROM numbered_orders
WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado')
QUALIFY arrival = min(arrival) OVER (PARTITION BY order_id)
