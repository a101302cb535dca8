-- uses: fact_ventas
SELECT
    categoria, subcategoria,
    sum(monto_total) AS ventas,
    sum(cantidad)::BIGINT AS unidades,
    (rank() OVER (PARTITION BY categoria ORDER BY ventas DESC))::INTEGER AS posicion
FROM fact_ventas JOIN dim_producto USING (product_key)
GROUP BY categoria, subcategoria
