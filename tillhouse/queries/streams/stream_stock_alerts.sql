-- uses: dim_producto, silver_detalle_pedidos
SELECT product_key, stock_actual, min(_source_modification_time) AS agotado_en, min(running)::BIGINT AS unidades
FROM (
    SELECT *, sum(cantidad) OVER (PARTITION BY product_id ORDER BY _source_modification_time) AS running
    FROM silver_detalle_pedidos
)
JOIN dim_producto USING (product_id)
WHERE stock_actual > 0 AND running >= stock_actual
GROUP BY product_key, stock_actual
