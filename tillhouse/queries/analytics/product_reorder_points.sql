-- uses: fact_ventas, stock_reports, upsert_latest_orders
WITH
today AS (SELECT (max(_source_modification_time) AT TIME ZONE 'UTC')::DATE AS as_of FROM pedidos_raw),
daily AS (
    SELECT product_key, sum(cantidad)::DOUBLE AS units
    FROM fact_ventas
    WHERE order_id NOT IN (SELECT order_id FROM upsert_latest_orders WHERE estado_pedido = 'cancelado')
        AND (SELECT as_of FROM today) - fecha_pedido BETWEEN 0 AND 89
    GROUP BY product_key, fecha_pedido
),
demand AS (SELECT product_key, list_resize(list(units), 90, 0) AS days FROM daily GROUP BY product_key),
stock AS (
    SELECT product_id AS product_key, arg_max(stock_actual, arrival) AS stock_actual
    FROM stock_reports
    GROUP BY product_id
)
SELECT
    product_key,
    list_avg(days) AS demanda_diaria,
    list_stddev_pop(days) AS desviacion,
    14 * demanda_diaria + 1.6448536269514715 * sqrt(14) * desviacion AS punto_pedido,
    stock_actual,
    stock_actual <= punto_pedido AS reponer
FROM demand LEFT JOIN stock USING (product_key)
