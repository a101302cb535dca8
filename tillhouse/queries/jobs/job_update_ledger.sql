-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: silver_clientes, silver_productos, silver_pedidos, silver_detalle_pedidos
-- uses: landing_upload_audit, landing_rescued_values
WITH
records (entidad, file_path, id) AS (
    SELECT 'clientes', _source_file, customer_id FROM clientes_raw
    UNION ALL SELECT 'productos', _source_file, product_id FROM productos_raw
    UNION ALL SELECT 'pedidos', _source_file, order_id FROM pedidos_raw
    UNION ALL SELECT 'detalle_pedidos', _source_file, order_item_id FROM detalle_pedidos_raw
),
cases (entidad, file_path, kind, n) AS (
    SELECT entidad, file_path, 'file', 1 FROM landed_files
    UNION ALL SELECT entidad, file_path, resultado, 1 FROM landing_upload_audit
    UNION ALL SELECT entidad, file_path, motivo, veces FROM landing_rescued_values
    UNION ALL SELECT entidad, file_path, if(id IS NULL, 'without id', 'with id'), 1 FROM records
    UNION ALL SELECT 'clientes', _source_file, 'first', 1 FROM first_customers
    UNION ALL SELECT 'productos', _source_file, 'first', 1 FROM first_products
    UNION ALL SELECT 'pedidos', _source_file, 'first', 1 FROM first_orders
    UNION ALL SELECT 'detalle_pedidos', _source_file, 'first', 1 FROM first_lines
    UNION ALL SELECT 'clientes', _source_file, 'kept', 1 FROM silver_clientes
    UNION ALL SELECT 'productos', _source_file, 'kept', 1 FROM silver_productos
    UNION ALL SELECT 'pedidos', _source_file, 'kept', 1 FROM silver_pedidos
    UNION ALL SELECT 'detalle_pedidos', _source_file, 'kept', 1 FROM silver_detalle_pedidos
),
dated AS (
    SELECT if(modified_at < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2) AS actualizacion, entidad, kind, n
    FROM cases JOIN landed_files USING (entidad, file_path)
),
entries AS (
    SELECT range::INTEGER AS actualizacion, unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos']) AS entidad
    FROM range(1, 4)
)
SELECT
    actualizacion, entidad,
    count(*) FILTER (kind = 'file') AS archivos,
    count(*) FILTER (kind = 'unreadable') AS ilegibles,
    count(*) FILTER (kind IN ('with id', 'without id')) AS registros,
    sum(if(kind = 'bad_type', n, 0))::BIGINT AS mal_tipados,
    sum(if(kind = 'unknown_field', n, 0))::BIGINT AS desconocidos,
    count(*) FILTER (kind = 'without id') AS sin_id,
    count(*) FILTER (kind = 'with id') - count(*) FILTER (kind = 'first') AS repetidos,
    count(*) FILTER (kind = 'first') - count(*) FILTER (kind = 'kept') AS descartados,
    count(*) FILTER (kind = 'kept') AS publicados
FROM entries LEFT JOIN dated USING (actualizacion, entidad)
GROUP BY actualizacion, entidad
