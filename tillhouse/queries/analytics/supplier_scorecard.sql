-- uses: fact_ventas
SELECT
    proveedor,
    count(DISTINCT product_key) AS productos,
    count(*) FILTER (sales_key IS NULL) AS productos_sin_ventas,
    coalesce(sum(stock_actual * precio_lista::DECIMAL(28, 2)) FILTER (stock_actual > 0 AND mention = 1), 0)
        AS valor_stock,
    coalesce(sum(monto_total), 0) AS ventas,
    coalesce(sum(monto_total) FILTER (estado_pedido = 'cancelado'), 0) AS ventas_canceladas
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key) AS mention
    FROM dim_producto LEFT JOIN fact_ventas USING (product_key)
)
GROUP BY proveedor
