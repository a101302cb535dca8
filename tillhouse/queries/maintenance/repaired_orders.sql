-- uses: first_orders
SELECT *
FROM (SELECT * REPLACE (replace(trim(estado_pedido, ' ' || chr(9)), ' ', '_') AS estado_pedido) FROM first_orders)
WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado')
