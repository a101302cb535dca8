-- uses: fact_ventas, numbered_products
WITH
prices AS (
    SELECT
        product_id AS product_key,
        make_timestamp(epoch_us(_source_modification_time))::DATE AS fecha_pedido,
        last(precio_unitario ORDER BY arrival) AS delivered
    FROM numbered_products
    WHERE precio_unitario > 0
    GROUP BY ALL
),
compared AS (
    SELECT fact_ventas.*, coalesce(delivered, precio_lista) AS precio_vigente
    FROM fact_ventas
    ASOF LEFT JOIN prices USING (product_key, fecha_pedido)
    JOIN dim_producto USING (product_key)
)
SELECT
    sales_key, product_key, fecha_pedido, precio_unitario, precio_vigente,
    (cantidad * (precio_unitario::DECIMAL(27, 2) - precio_vigente))::DECIMAL(38, 2) AS diferencia
FROM compared
WHERE 10 * abs(precio_unitario::DECIMAL(27, 2) - precio_vigente) > precio_vigente
