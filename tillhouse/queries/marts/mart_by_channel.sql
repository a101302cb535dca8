-- uses: fact_ventas
SELECT
    canal_venta,
    sum(monto_total) AS ventas,
    count(DISTINCT order_id) AS pedidos,
    ventas::DOUBLE / pedidos AS ticket_promedio
FROM fact_ventas
GROUP BY canal_venta
