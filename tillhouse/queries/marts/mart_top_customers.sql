-- uses: fact_ventas
SELECT
    (row_number() OVER (ORDER BY sum(monto_total) DESC, customer_key))::INTEGER AS posicion,
    customer_key, nombre_completo, pais, segmento,
    sum(monto_total) AS ventas,
    count(DISTINCT order_id) AS pedidos
FROM fact_ventas JOIN dim_cliente USING (customer_key)
GROUP BY customer_key, nombre_completo, pais, segmento
QUALIFY posicion <= 20
