-- uses: cleaned_products
SELECT
    *,
    row_number() OVER (
        PARTITION BY product_id
        ORDER BY _source_modification_time, _source_file,
            nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual
    ) AS arrival
FROM cleaned_products
