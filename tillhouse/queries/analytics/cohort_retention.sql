-- uses: fact_ventas
WITH members AS (
    SELECT customer_key, date_trunc('month', fecha_registro)::DATE AS cohorte,
        count(*) OVER (PARTITION BY cohorte) AS registrados
    FROM dim_cliente
)
SELECT
    cohorte, date_diff('month', cohorte, fecha_pedido)::INTEGER AS meses, registrados,
    count(DISTINCT customer_key) AS activos,
    activos / registrados AS retencion,
    sum(monto_total) AS ventas
FROM fact_ventas JOIN members USING (customer_key)
WHERE fecha_pedido >= cohorte
GROUP BY cohorte, meses, registrados
