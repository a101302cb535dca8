-- uses: first_orders
SELECT * FROM first_orders WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado')
