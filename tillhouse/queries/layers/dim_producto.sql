-- uses: silver_productos
SELECT
    product_id AS product_key, product_id, nombre_producto, categoria, subcategoria,
    precio_unitario AS precio_lista, proveedor, stock_actual
FROM silver_productos
