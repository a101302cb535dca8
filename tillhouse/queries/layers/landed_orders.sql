-- uses: json_records
SELECT
    CASE WHEN json_type(record, 'order_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(record, 'customer_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'customer_id' AS BIGINT) END AS customer_id,
    record ->> 'fecha_pedido' AS fecha_pedido,
    record ->> 'canal_venta' AS canal_venta,
    record ->> 'estado_pedido' AS estado_pedido,
    CASE WHEN json_type(record, 'total_pedido') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(record ->> 'total_pedido' AS DOUBLE) END AS total_pedido,
    modified_at AS _ingested_at,
    file_path AS _source_file,
    modified_at AS _source_modification_time
FROM json_records
WHERE entidad = 'pedidos'
