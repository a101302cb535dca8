-- uses: first_lines
SELECT * FROM first_lines WHERE cantidad > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
