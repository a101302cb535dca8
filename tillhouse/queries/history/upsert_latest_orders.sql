-- uses: numbered_orders
SELECT * EXCLUDE (_ingested_at, arrival)
FROM numbered_orders
WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado')
QUALIFY arrival = max(arrival) OVER (PARTITION BY order_id)
