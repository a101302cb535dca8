-- uses: fact_ventas
SELECT
    pais,
    sum(monto_total) AS ventas,
    count(DISTINCT customer_key) AS clientes,
    count(DISTINCT order_id) AS pedidos
FROM fact_ventas JOIN dim_cliente USING (customer_key)
GROUP BY pais
