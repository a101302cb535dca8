-- uses: cleaned_orders
SELECT
    *,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY _source_modification_time, _source_file,
            customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido
    ) AS arrival
FROM cleaned_orders
