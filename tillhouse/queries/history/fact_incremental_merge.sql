-- uses: fact_ventas
SELECT
    sales_key, sale.order_id, customer_key, product_key, date_key, monto_total,
    CASE
        WHEN line._source_modification_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'line'
        WHEN header._source_modification_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'order'
        WHEN buyer._source_modification_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'customer'
        WHEN product._source_modification_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'product'
    END AS causa
FROM fact_ventas AS sale
JOIN silver_detalle_pedidos AS line USING (order_item_id)
JOIN silver_pedidos AS header ON header.order_id = sale.order_id
JOIN silver_clientes AS buyer ON buyer.customer_id = sale.customer_key
JOIN silver_productos AS product ON product.product_id = sale.product_key
WHERE causa IS NOT NULL
