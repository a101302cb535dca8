-- uses: silver_pedidos, priced_lines
SELECT
    order_id, total_pedido,
    count(order_item_id) AS lineas,
    coalesce(sum(monto_total), 0) AS total_lineas,
    total_pedido - total_lineas AS diferencia,
    CASE
        WHEN count(estado_pedido) = 0 THEN 'no_header'
        WHEN lineas = 0 THEN 'no_lines'
        WHEN total_pedido IS NULL THEN 'no_total'
        WHEN diferencia = 0 THEN 'match'
        ELSE 'differs'
    END AS resultado
FROM silver_pedidos FULL JOIN priced_lines USING (order_id)
GROUP BY order_id, total_pedido
