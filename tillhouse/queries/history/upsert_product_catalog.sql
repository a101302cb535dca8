-- uses: numbered_products
SELECT
    product_id,
    last(nombre_producto ORDER BY arrival) FILTER (nombre_producto IS NOT NULL) AS nombre_producto,
    last(categoria ORDER BY arrival) FILTER (categoria IS NOT NULL) AS categoria,
    last(subcategoria ORDER BY arrival) FILTER (subcategoria IS NOT NULL) AS subcategoria,
    last(precio_unitario ORDER BY arrival) FILTER (precio_unitario IS NOT NULL) AS precio_unitario,
    last(proveedor ORDER BY arrival) FILTER (proveedor IS NOT NULL) AS proveedor,
    last(stock_actual ORDER BY arrival) FILTER (stock_actual IS NOT NULL) AS stock_actual,
    min(_source_modification_time) AS creado_en,
    max(_source_modification_time) AS actualizado_en
FROM numbered_products
WHERE numbered_products.precio_unitario > 0
GROUP BY product_id
