-- uses: fact_ventas
SELECT
    categoria,
    sum(monto_total) AS ventas,
    sum(cantidad)::BIGINT AS unidades
FROM fact_ventas JOIN dim_producto USING (product_key)
GROUP BY categoria
