-- uses: fact_ventas
SELECT
    *,
    CASE WHEN stock_actual > 0 AND unidades > 0 THEN unidades / stock_actual END AS rotacion,
    CASE WHEN stock_actual > 0 AND unidades > 0
        THEN stock_actual / (unidades / (SELECT count(DISTINCT fecha_pedido) FROM fact_ventas)) END AS cobertura_dias
FROM (
    SELECT
        product_key, categoria, stock_actual,
        coalesce(sum(cantidad), 0)::BIGINT AS unidades,
        coalesce(sum(monto_total), 0) AS ventas
    FROM dim_producto LEFT JOIN fact_ventas USING (product_key)
    GROUP BY ALL
)
