-- uses: fact_ventas
SELECT
    CASE grouping(anio, trimestre, mes_numero)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS nivel,
    anio, trimestre, mes_numero,
    sum(monto_total) AS ventas,
    count(DISTINCT order_id) AS pedidos,
    count(DISTINCT customer_key) AS clientes
FROM fact_ventas JOIN dim_fecha USING (date_key)
GROUP BY ROLLUP (anio, trimestre, mes_numero)
HAVING count(*) > 0
