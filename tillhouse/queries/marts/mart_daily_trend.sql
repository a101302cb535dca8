-- uses: fact_ventas
SELECT
    date_key, fecha,
    sum(monto_total) AS ventas,
    count(DISTINCT order_id) AS pedidos,
    sum(cantidad)::BIGINT AS unidades
FROM fact_ventas JOIN dim_fecha USING (date_key)
GROUP BY date_key, fecha
