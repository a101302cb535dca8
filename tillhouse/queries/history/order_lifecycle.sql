-- uses: cleaned_orders, silver_detalle_pedidos
WITH milestones AS (
    SELECT
        order_id,
        min(_source_modification_time) AS recibido_en,
        min(_source_modification_time) FILTER (estado_pedido = 'completado') AS completado_en,
        min(_source_modification_time) FILTER (estado_pedido = 'cancelado') AS cancelado_en,
        (epoch_us(least(completado_en, cancelado_en)) - epoch_us(recibido_en)) / 3.6e9 AS horas_hasta_cierre
    FROM cleaned_orders
    WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado')
    GROUP BY order_id
)
SELECT
    milestones.*,
    count(order_item_id) AS lineas,
    min(_source_modification_time) AS primera_linea_en,
    max(_source_modification_time) AS ultima_linea_en
FROM milestones
LEFT JOIN silver_detalle_pedidos USING (order_id)
GROUP BY ALL
