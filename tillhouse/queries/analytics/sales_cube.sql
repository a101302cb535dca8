-- uses: fact_ventas
SELECT
    grouping(pais, categoria, canal_venta)::INTEGER AS nivel,
    pais, categoria, canal_venta,
    sum(monto_total) AS ventas,
    sum(cantidad)::BIGINT AS unidades,
    count(DISTINCT order_id) AS pedidos
FROM fact_ventas JOIN dim_cliente USING (customer_key) JOIN dim_producto USING (product_key)
GROUP BY CUBE (pais, categoria, canal_venta)
HAVING count(*) > 0
