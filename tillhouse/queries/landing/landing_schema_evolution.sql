-- uses: json_records
SELECT
    CASE WHEN json_type(record, 'order_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(record ->> 'order_id' AS BIGINT) END AS order_id,
    CASE WHEN json_type(record, 'total_pedido') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(record ->> 'total_pedido' AS DOUBLE) END AS total_pedido,
    record ->> 'cupon' AS cupon,
    file_path AS _source_file
FROM json_records
WHERE entidad = 'pedidos'
