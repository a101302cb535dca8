-- uses: fact_ventas
SELECT
    order_item_id, line.order_id, line.product_id,
    CASE
        WHEN header.order_id IS NULL THEN 'no_order'
        WHEN customer_key IS NULL THEN 'no_customer'
        WHEN product_key IS NULL THEN 'no_product'
        WHEN fecha_pedido IS NULL THEN 'no_date'
        ELSE 'rule'
    END AS causa,
    monto_total
FROM (SELECT * FROM priced_lines ANTI JOIN fact_ventas USING (order_item_id)) AS line
LEFT JOIN silver_pedidos AS header ON header.order_id = line.order_id
LEFT JOIN dim_cliente ON customer_key = header.customer_id
LEFT JOIN dim_producto ON product_key = line.product_id
