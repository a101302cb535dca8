-- uses: json_records
SELECT
    CASE WHEN json_type(record, 'order_item_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'order_item_id' AS BIGINT) END AS order_item_id,
    CASE WHEN json_type(record, 'order_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(record, 'product_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'product_id' AS BIGINT) END AS product_id,
    CASE WHEN json_type(record, 'cantidad') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'cantidad' AS BIGINT) END AS cantidad,
    CASE WHEN json_type(record, 'precio_unitario') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(record ->> 'precio_unitario' AS DOUBLE) END AS precio_unitario,
    CASE WHEN json_type(record, 'descuento') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(record ->> 'descuento' AS DOUBLE) END AS descuento,
    modified_at AS _ingested_at,
    file_path AS _source_file,
    modified_at AS _source_modification_time
FROM json_records
WHERE entidad = 'detalle_pedidos'
