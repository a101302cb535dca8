-- uses: first_and_last_files as landed_files
-- uses: landed_customers, landed_products, landed_orders, landed_lines
WITH
records (entidad, path, clave, record) AS (
    SELECT
        'clientes', _source_file, customer_id,
        json_array(nombre, apellido, email, ciudad, pais, fecha_registro, segmento)
    FROM landed_customers
    UNION ALL
    SELECT
        'productos', _source_file, product_id,
        json_array(nombre_producto, categoria, subcategoria, precio_unitario + 0.0, proveedor, stock_actual)
    FROM landed_products
    UNION ALL
    SELECT
        'pedidos', _source_file, order_id,
        json_array(customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido + 0.0)
    FROM landed_orders
    UNION ALL
    SELECT
        'detalle_pedidos', _source_file, order_item_id,
        json_array(order_id, product_id, cantidad, precio_unitario + 0.0, descuento + 0.0)
    FROM landed_lines
),
versions AS (
    SELECT
        entidad, path[2:] AS file_path, clave,
        list_sort(list(DISTINCT record::VARCHAR) FILTER (path[1] = 'F')) AS earlier,
        list_sort(list(DISTINCT record::VARCHAR) FILTER (path[1] = 'L')) AS later
    FROM records
    WHERE clave IS NOT NULL
    GROUP BY ALL
)
SELECT
    entidad, file_path, clave,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'withdrawn' ELSE 'changed' END AS cambio
FROM versions
WHERE earlier IS DISTINCT FROM later
