-- uses: silver_clientes, silver_productos, silver_pedidos, silver_detalle_pedidos
SELECT
    'pedido_cliente' AS relacion, customer_id AS clave, count(*) AS filas,
    CASE WHEN customer_id IN (SELECT customer_id FROM clientes_raw) THEN 'dropped' ELSE 'unknown' END AS causa
FROM silver_pedidos ANTI JOIN silver_clientes USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT
    'detalle_pedido' AS relacion, order_id AS clave, count(*) AS filas,
    CASE WHEN order_id IN (SELECT order_id FROM pedidos_raw) THEN 'dropped' ELSE 'unknown' END AS causa
FROM silver_detalle_pedidos ANTI JOIN silver_pedidos USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
UNION ALL
SELECT
    'detalle_producto' AS relacion, product_id AS clave, count(*) AS filas,
    CASE WHEN product_id IN (SELECT product_id FROM productos_raw) THEN 'dropped' ELSE 'unknown' END AS causa
FROM silver_detalle_pedidos ANTI JOIN silver_productos USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
