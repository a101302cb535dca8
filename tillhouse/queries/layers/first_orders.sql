-- uses: cleaned_orders
SELECT *
FROM cleaned_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY _source_modification_time, _source_file,
        customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido, _ingested_at
) = 1
