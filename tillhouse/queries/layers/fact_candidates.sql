-- uses: priced_lines, silver_pedidos, dim_cliente, dim_producto, dim_fecha
SELECT
    order_item_id AS sales_key, order_item_id, order_id, customer_key, product_key, date_key, fecha_pedido,
    canal_venta, estado_pedido, cantidad, precio_unitario, descuento, monto_total, total_pedido
FROM priced_lines
JOIN silver_pedidos USING (order_id)
JOIN dim_cliente USING (customer_id)
JOIN dim_producto USING (product_id)
JOIN dim_fecha ON fecha = fecha_pedido
