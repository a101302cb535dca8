SELECT
    product_id,
    trim(nombre_producto, ' ') AS nombre_producto,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(categoria, ' '), ' ')], ' ')
        AS categoria,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(subcategoria, ' '), ' ')], ' ')
        AS subcategoria,
    TRY_CAST(precio_unitario::VARCHAR AS DECIMAL(18, 2)) AS precio_unitario,
    trim(proveedor, ' ') AS proveedor,
    TRY_CAST(stock_actual AS INTEGER) AS stock_actual,
    _ingested_at, _source_file, _source_modification_time
FROM productos_raw
