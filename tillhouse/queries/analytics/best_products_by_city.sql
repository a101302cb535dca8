-- uses: fact_ventas
SELECT
    pais, ciudad,
    (row_number() OVER (PARTITION BY pais, ciudad ORDER BY sum(monto_total) DESC, product_key))::INTEGER AS posicion,
    product_key,
    sum(monto_total) AS ventas,
    ventas::DOUBLE / nullif(sum(sum(monto_total)) OVER (PARTITION BY pais, ciudad), 0) AS cuota
FROM fact_ventas JOIN dim_cliente USING (customer_key)
GROUP BY pais, ciudad, product_key
QUALIFY posicion <= 3
