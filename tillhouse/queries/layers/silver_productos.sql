-- uses: first_products
SELECT * FROM first_products WHERE precio_unitario > 0
