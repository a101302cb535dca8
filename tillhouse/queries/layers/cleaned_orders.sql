SELECT
    order_id,
    customer_id,
    CASE WHEN fecha_pedido SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND fecha_pedido >= '0001'
        THEN TRY_CAST(fecha_pedido AS DATE) END AS fecha_pedido,
    lower(trim(canal_venta, ' ')) AS canal_venta,
    lower(trim(estado_pedido, ' ')) AS estado_pedido,
    TRY_CAST(total_pedido::VARCHAR AS DECIMAL(18, 2)) AS total_pedido,
    _ingested_at, _source_file, _source_modification_time
FROM pedidos_raw
