-- uses: fact_ventas, customer_history
WITH taken AS (
    SELECT
        past.pais, past.segmento, monto_total,
        past.pais IS DISTINCT FROM buyer.pais OR past.segmento <> buyer.segmento AS moved
    FROM fact_ventas
    JOIN dim_cliente AS buyer USING (customer_key)
    JOIN customer_history AS past ON past.customer_id = customer_key
    WHERE version = 1 OR make_timestamp(epoch_us(valido_desde))::DATE <= fecha_pedido
    QUALIFY version = max(version) OVER (PARTITION BY sales_key)
)
SELECT
    pais, segmento,
    count(*) AS lineas,
    sum(monto_total) AS ventas,
    coalesce(sum(monto_total) FILTER (moved), 0) AS ventas_reasignadas
FROM taken
GROUP BY pais, segmento
