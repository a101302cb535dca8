-- uses: file_values
WITH
layouts (entidad, names) AS (VALUES
    ('clientes',
        ['customer_id', 'nombre', 'apellido', 'email', 'ciudad', 'pais', 'fecha_registro', 'segmento']),
    ('productos',
        ['product_id', 'nombre_producto', 'categoria', 'subcategoria', 'precio_unitario', 'proveedor', 'stock_actual']),
    ('pedidos',
        ['order_id', 'customer_id', 'fecha_pedido', 'canal_venta', 'estado_pedido', 'total_pedido']),
    ('detalle_pedidos',
        ['order_item_id', 'order_id', 'product_id', 'cantidad', 'precio_unitario', 'descuento'])
),
placed AS (
    SELECT *, names[coalesce(place, list_position(names, campo))] AS name
    FROM file_values JOIN layouts USING (entidad)
    WHERE valor IS NOT NULL
)
SELECT
    entidad, file_path, coalesce(name, placed.campo, '') AS campo, valor,
    CASE WHEN name IS NULL THEN 'unknown_field' ELSE 'bad_type' END AS motivo,
    count(*) AS veces
FROM placed
WHERE name IS NULL
    OR (name IN ('customer_id', 'product_id', 'order_id', 'order_item_id', 'stock_actual', 'cantidad')
        AND NOT is_integer)
    OR (name IN ('precio_unitario', 'total_pedido', 'descuento') AND NOT is_number)
GROUP BY ALL
