-- uses: fact_ventas
SELECT
    categoria,
    count(*) AS lineas,
    CASE WHEN count(DISTINCT descuento) > 1 THEN regr_slope(cantidad, descuento) END AS pendiente,
    CASE WHEN count(DISTINCT descuento) > 1 THEN regr_intercept(cantidad, descuento) END AS intercepto,
    CASE WHEN count(DISTINCT descuento) > 1 AND count(DISTINCT cantidad) > 1 THEN regr_r2(cantidad, descuento) END AS r2
FROM fact_ventas JOIN dim_producto USING (product_key)
GROUP BY categoria
