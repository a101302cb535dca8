SELECT
    order_item_id,
    order_id,
    product_id,
    TRY_CAST(cantidad AS INTEGER) AS cantidad,
    TRY_CAST(precio_unitario::VARCHAR AS DECIMAL(18, 2)) AS precio_unitario,
    TRY_CAST(descuento::VARCHAR AS DECIMAL(9, 4)) AS descuento,
    _ingested_at, _source_file, _source_modification_time
FROM detalle_pedidos_raw
