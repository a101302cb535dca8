-- uses: fact_ventas
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recencia_dias DESC) - 1) // count(*) OVER ())::INTEGER AS puntaje_r,
    (1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // count(*) OVER ())::INTEGER AS puntaje_f,
    (1 + 5 * (rank() OVER (ORDER BY ventas) - 1) // count(*) OVER ())::INTEGER AS puntaje_m
FROM (
    SELECT
        customer_key,
        (max(max(fecha_pedido)) OVER () - max(fecha_pedido))::INTEGER AS recencia_dias,
        count(DISTINCT order_id) AS pedidos,
        sum(monto_total) AS ventas
    FROM fact_ventas
    GROUP BY customer_key
)
