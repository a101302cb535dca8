-- uses: fact_ventas, upsert_latest_orders
SELECT
    mes,
    CASE WHEN mes = DATE '2024-11-01' THEN latest.estado_pedido ELSE sale.estado_pedido END AS estado_pedido,
    count(*) AS lineas,
    count(DISTINCT order_id) AS pedidos,
    sum(monto_total) AS ventas
FROM (SELECT *, date_trunc('month', fecha_pedido)::DATE AS mes FROM fact_ventas) AS sale
JOIN upsert_latest_orders AS latest USING (order_id)
GROUP BY 1, 2
