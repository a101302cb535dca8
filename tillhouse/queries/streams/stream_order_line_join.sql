-- uses: silver_pedidos, priced_lines
SELECT
    order_item_id, order_id, customer_id, product_id, canal_venta, monto_total,
    (floor(epoch(line._source_modification_time)) - floor(epoch(header._source_modification_time)))::BIGINT
        AS espera_segundos
FROM priced_lines AS line JOIN silver_pedidos AS header USING (order_id)
WHERE line._source_modification_time
    BETWEEN header._source_modification_time - INTERVAL 72 HOUR AND header._source_modification_time + INTERVAL 72 HOUR
