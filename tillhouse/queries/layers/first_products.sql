-- uses: cleaned_products
SELECT *
FROM cleaned_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY _source_modification_time, _source_file,
        nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual, _ingested_at
) = 1
