-- uses: landed_customers as clientes_raw, landed_products as productos_raw
-- uses: landed_orders as pedidos_raw, landed_lines as detalle_pedidos_raw
-- uses: silver_clientes, silver_productos, silver_pedidos, silver_detalle_pedidos
WITH
arrivals (entidad, arrived, lacks_id) AS (
    SELECT 'clientes', _source_modification_time, false FROM silver_clientes
    UNION ALL SELECT 'productos', _source_modification_time, false FROM silver_productos
    UNION ALL SELECT 'pedidos', _source_modification_time, false FROM silver_pedidos
    UNION ALL SELECT 'detalle_pedidos', _source_modification_time, false FROM silver_detalle_pedidos
    UNION ALL SELECT 'clientes', _source_modification_time, true
        FROM clientes_raw WHERE customer_id IS NULL
    UNION ALL SELECT 'productos', _source_modification_time, true
        FROM productos_raw WHERE product_id IS NULL
    UNION ALL SELECT 'pedidos', _source_modification_time, true
        FROM pedidos_raw WHERE order_id IS NULL
    UNION ALL SELECT 'detalle_pedidos', _source_modification_time, true
        FROM detalle_pedidos_raw WHERE order_item_id IS NULL
),
counts AS (
    SELECT
        entidad,
        1 + (arrived >= TIMESTAMPTZ '2025-02-01 00:00:00+00')::INTEGER
            + (arrived >= TIMESTAMPTZ '2025-03-01 00:00:00+00')::INTEGER AS actualizacion,
        count(*) FILTER (lacks_id) AS without_id,
        count(*) FILTER (NOT lacks_id) AS kept
    FROM arrivals
    GROUP BY ALL
),
updates AS (
    SELECT entidad, unnest([1, 2, 3]) AS actualizacion
    FROM unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos']) AS entities (entidad)
),
blocked AS (
    SELECT *, coalesce(sum(without_id) OVER (PARTITION BY entidad ORDER BY actualizacion), 0)::BIGINT AS ids_nulos
    FROM updates LEFT JOIN counts USING (entidad, actualizacion)
)
SELECT
    entidad, actualizacion,
    CASE WHEN ids_nulos = 0 THEN 'committed' ELSE 'aborted' END AS resultado,
    ids_nulos,
    coalesce(sum(kept) FILTER (ids_nulos = 0) OVER (PARTITION BY entidad ORDER BY actualizacion), 0)::BIGINT AS filas
FROM blocked
