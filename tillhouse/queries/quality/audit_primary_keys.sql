-- uses: cleaned_customers, cleaned_products, cleaned_orders, cleaned_lines
WITH ids (tabla, copies, versions) AS (
    SELECT 'clientes_raw', count(*),
        count(DISTINCT (nombre, apellido, email, ciudad, pais, fecha_registro, segmento))
    FROM cleaned_customers GROUP BY customer_id
    UNION ALL
    SELECT 'productos_raw', count(*),
        count(DISTINCT (nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual))
    FROM cleaned_products GROUP BY product_id
    UNION ALL
    SELECT 'pedidos_raw', count(*),
        count(DISTINCT (customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido))
    FROM cleaned_orders GROUP BY order_id
    UNION ALL
    SELECT 'detalle_pedidos_raw', count(*),
        count(DISTINCT (order_id, product_id, cantidad, precio_unitario, descuento))
    FROM cleaned_lines GROUP BY order_item_id
)
SELECT
    tabla,
    coalesce(sum(copies), 0)::BIGINT AS filas,
    count(copies) AS claves,
    count(*) FILTER (copies > 1) AS claves_repetidas,
    count(*) FILTER (versions > 1) AS claves_en_conflicto,
    coalesce(max(copies), 0) AS max_filas
FROM unnest(['clientes_raw', 'productos_raw', 'pedidos_raw', 'detalle_pedidos_raw']) AS tables (tabla)
LEFT JOIN ids USING (tabla)
GROUP BY tabla
