-- uses: fact_ventas
SELECT
    order_id, total_pedido,
    count(*) AS lineas,
    sum(monto_total) AS ventas,
    total_pedido - ventas AS diferencia,
    CASE WHEN total_pedido IS NULL THEN 'no_total' WHEN diferencia = 0 THEN 'match' ELSE 'differs' END AS resultado
FROM fact_ventas
GROUP BY order_id, total_pedido
