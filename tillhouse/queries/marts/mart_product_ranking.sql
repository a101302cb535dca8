-- uses: fact_ventas
SELECT
    product_key, nombre_producto, categoria,
    sum(monto_total) AS ventas,
    sum(cantidad)::BIGINT AS unidades,
    rank() OVER (ORDER BY ventas DESC) AS posicion
FROM fact_ventas JOIN dim_producto USING (product_key)
GROUP BY product_key, nombre_producto, categoria
